"""URL filtering by fixed rules and by path templates learned from labelled pages.

Each host's paths form a trie of segments. Id-like segments are first replaced with placeholders,
giving the path's shape. The tries of all hosts are then traversed together from the root. At each
node, rare branches are pooled, and branches with statistically indistinguishable labels are merged
into a wildcard along with their subtrees. Each path from the root is a template, which is blocked
if nearly all of its labelled pages are bad.

Each iteration advances every node to its next fork, where branches remain distinct, however deep
that is. The number of iterations therefore depends on the forks along a path, not on its depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from trialweave.functions.base import ColumnOrName, as_column, quoted
from trialweave.functions.text import ascii_lower
from trialweave.llm.expressions import let, null_to_empty, unique_column_name
from trialweave.llm.quality import failed_rules, measure
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.workspace import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Patterns for the variable parts of a path (UUIDs, hex ids, numbers) and their placeholders.
_PLACEHOLDER_PATTERNS = [
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}", "{id}"),
    ("[0-9]+", "{n}"),
]

_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"
)

_COUNT_COLUMNS = ["pages", "labelled", "bad"]
_NODE_KEYS = ["host", "template"]
_SIBLING_KEYS = ["node", "depth"]
_WILDCARD = "*"
_GROUPING_SCHEMA = (
    "struct<groups: array<int>, speaker: struct<labelled: long, bad: long>>"
)


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` verdict for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and blocking templates.

    A branch is rare if it has fewer than ``min_pages`` pages. Two branches are distinct if their
    bad-page rates differ by more than ``min_z`` standard errors. A template's purity is its
    bad-page rate, smoothed towards the host's rate with a pseudocount of ``smoothing`` pages; the
    host's rate is likewise smoothed towards 0. Templates that reach ``min_purity`` are blocked.
    """

    min_pages: int = 10
    min_z: float = 3.0
    smoothing: float = 4.0
    min_purity: float = 0.8


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def has_junk_content(html: ColumnOrName) -> Column:
    """Return whether a fetched page's text fails a quality rule, or null if it is too short."""

    def to_label(failures: Column) -> Column:
        return when(~array_contains(failures, "too_short"), size(failures) > 0)

    text = regexp_replace(null_to_empty(html), _MARKUP_PATTERN, " ")
    return let(let(let(text, measure), failed_rules), to_label)


def classify_urls(
    pages: DataFrame,
    is_bad: ColumnOrName,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
    *,
    url: ColumnOrName = "url",
    columns: Sequence[str] | None = None,
    into: str = "judgement",
) -> DataFrame:
    """Return ``columns`` (all by default) plus a struct column ``into`` with each URL's verdict.

    ``is_bad`` is the page label, null if unknown (e.g. for URLs not yet fetched). The struct has
    ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. The longest matching
    rule takes precedence, with ties going to the earlier rule. If no rule matches, the template
    determines the verdict.

    A URL that is null or has no ``://`` gets an empty host and path and is never blocked by a
    template. Path depth is unlimited. Duplicate rows are each counted and get the same verdict.
    Empty input gives empty output. Selected columns are preserved regardless of name, including
    nulls, except that an existing ``into`` column is overwritten.

    Pages are pre-aggregated by host and path shape before any shuffle. Templates are joined back
    in a way that lets adaptive query execution handle skewed hosts and paths.
    """
    key_col, page_col, lookup_col = (
        unique_column_name(pages, name) for name in ("shape", "own", "found")
    )
    join_key = struct(
        extract_host(url).alias("host"), _shape(extract_path(url)).alias("shape")
    )
    page = struct(
        extract_path(url).alias("path"), as_column(is_bad).cast("boolean").alias("bad")
    )
    selected_cols = map(quoted, pages.columns if columns is None else columns)
    parsed = materialize(
        pages.select(*selected_cols, join_key.alias(key_col), page.alias(page_col))
    )

    templates = learn_templates(
        parsed.select(f"{key_col}.*", f"{page_col}.bad"), settings
    )
    lookup = templates.select(struct("host", "shape"), struct("template", "purity"))
    joined = join_lookup(
        parsed, materialize(lookup.toDF(key_col, lookup_col)), [key_col]
    )

    host = col(key_col).host
    path = col(page_col).path
    template_match = col(lookup_col)
    rule = _match_longest_rule(host, path, rules)
    is_blocked = (host != "") & (template_match.purity >= settings.min_purity)
    classification = struct(
        host.alias("host"),
        path.alias("path"),
        rule["name"].alias("rule"),
        coalesce(rule.verdict, when(is_blocked, "block").otherwise("allow")).alias(
            "verdict"
        ),
        template_match.template.alias("template"),
        template_match.purity.alias("purity"),
    )
    return joined.withColumn(into, classification).drop(key_col, page_col, lookup_col)


def learn_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each ``host`` and ``shape`` from ``bad`` labels."""
    pending = materialize(
        pages.groupBy("host", "shape")
        .agg(count("*"), count("bad"), count_if("bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumn("rest", array_remove(split("shape", "/"), ""))
        .withColumn("template", lit(""))
    )
    finished, is_finished = [], size("rest") == 0
    while not finished or not pending.isEmpty():
        extended = materialize(_extend_templates(pending, settings))
        finished.append(extended.filter(is_finished))
        pending = extended.filter(~is_finished)
    shapes = union_tables(*finished).replace("", "/", "template")

    def smoothed_rate(prior: Column) -> Column:
        pseudocount = settings.smoothing
        return (F.sum("bad") + pseudocount * prior) / (F.sum("labelled") + pseudocount)

    host_rates = shapes.groupBy("host").agg(smoothed_rate(lit(0)).alias("host_rate"))
    templates = (
        join_lookup(_sum_counts(shapes, _NODE_KEYS), host_rates, ["host"])
        .groupBy(*_NODE_KEYS, "host_rate")
        .agg(smoothed_rate(col("host_rate")).alias("purity"))
    )
    return join_lookup(shapes, templates, _NODE_KEYS).select(
        "host", "shape", "template", "purity"
    )


def _shape(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDER_PATTERNS:
        path = regexp_replace(path, pattern, placeholder)
    return path


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _extend_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move segments from each path's ``rest`` to its template, up to and including the next fork.

    All of a node's paths share a template until that fork, so every depth below the node can be
    evaluated in one pass. Only the segments after the fork need to be re-evaluated.
    """
    shapes = shapes.withColumn("path", _hash_path("shape"))
    segments = shapes.select(
        "path", _hash_path("template").alias("node"), "rest", *_COUNT_COLUMNS
    ).select(
        "path", "node", *_COUNT_COLUMNS, posexplode("rest").alias("depth", "segment")
    )
    branch_keys = [*_SIBLING_KEYS, "segment"]
    pooled_segment = when(col("pages") >= settings.min_pages, col("segment")).otherwise(
        _WILDCARD
    )
    pooled = _sum_counts(
        _sum_counts(segments, branch_keys).withColumn("segment", pooled_segment),
        branch_keys,
    )
    bad_percent = floor(try_divide(100 * col("bad"), "labelled"))
    branches = pooled.withColumn("percent", coalesce(bad_percent, lit(-1)))

    merged = materialize(_merge_siblings(branches, settings.min_z))
    step_lookup = join_lookup(
        branches, merged, [*_SIBLING_KEYS, "percent"], "inner"
    ).select(*branch_keys, "step")
    forks = merged.filter("is_fork").groupBy("node").agg(F.min("depth").alias("fork"))
    resolved = join_lookup(segments, forks, ["node"]).filter(
        col("depth") <= coalesce("fork", "depth")
    )
    step = coalesce("step", lit(_WILDCARD)).alias("step")
    sorted_steps = sort_array(collect_list(struct("depth", step)))
    path_steps = (
        join_lookup(resolved, step_lookup, branch_keys)
        .groupBy("path")
        .agg(sorted_steps.step.alias("steps"))
    )
    n_consumed = size(coalesce("steps", array()))
    return (
        join_lookup(shapes, path_steps, ["path"])
        .withColumn("template", concat_ws("/", "template", "steps"))
        .withColumn("rest", F.slice("rest", n_consumed + 1, size("rest")))
        .drop("path", "steps")
    )


def _hash_path(path_col: str) -> Column:
    """Hash the host and path to a compact key, so exploded rows need not carry the full path."""
    return unhex(sha2(concat("host", lit("/"), path_col), 256))


def _merge_siblings(branches: DataFrame, min_z: float) -> DataFrame:
    """Merge similar siblings, returning ``step`` and ``is_fork`` for each bad-page ``percent``.

    Siblings are bucketed by integer percent, and the branch with the most labels represents its
    bucket (the ``speaker`` field). This bounds the list size however many children a node has.
    Buckets are scanned in order from unlabelled to 100% bad. Each joins the preceding group unless
    it differs significantly from that group's branch with the most labels.

    A group with a single frequent branch keeps its segment name. The group containing the rare
    branches, or otherwise the multi-branch group with the lowest bad-page rate, is named ``*``.
    Any other group is named ``*#`` followed by its minimum percent.
    """

    def assign_group(acc: Column, entry: Column) -> Column:
        is_distinct = _proportions_differ(entry.speaker, acc.speaker, min_z)
        group_id = zeroifnull(array_max(acc.groups)) + is_distinct.cast("int")
        is_representative = is_distinct | (
            entry.speaker.labelled >= acc.speaker.labelled
        )
        return struct(
            array_append(acc.groups, group_id).alias("groups"),
            when(is_representative, entry.speaker)
            .otherwise(acc.speaker)
            .alias("speaker"),
        )

    buckets = branches.groupBy(*_SIBLING_KEYS, "percent").agg(
        F.max(struct("labelled", "bad")).alias("speaker"),
        count("*").alias("branches"),
        F.min("segment").alias("segment"),
        bool_or(col("segment") == _WILDCARD).alias("has_rare"),
    )
    entries = sort_array(collect_list(struct(*buckets.drop(*_SIBLING_KEYS).columns)))
    initial_state = struct(array(), struct(lit(0), lit(0))).cast(_GROUPING_SCHEMA)
    grouped = (
        buckets.groupBy(*_SIBLING_KEYS)
        .agg(
            entries.alias("entry"),
            aggregate(entries, initial_state, assign_group).groups.alias("group"),
        )
        .select(*_SIBLING_KEYS, inline(arrays_zip("entry", "group")))
        .select(*_SIBLING_KEYS, "entry.*", "group")
    )

    sibling_window = Window.partitionBy(*_SIBLING_KEYS)
    group_window = Window.partitionBy(*_SIBLING_KEYS, "group")
    has_rare = bool_or("has_rare").over(group_window)
    is_merged = has_rare | (F.sum("branches").over(group_window) > 1)
    wildcard_rank = col("claim")
    step = (
        when(wildcard_rank.isNull(), col("segment"))
        .when(wildcard_rank == F.min(wildcard_rank).over(sibling_window), _WILDCARD)
        .otherwise(concat_ws("#", lit(_WILDCARD), F.min("percent").over(group_window)))
    )
    is_fork = F.max("group").over(sibling_window) > 0
    return grouped.withColumn(
        "claim", when(is_merged, struct(~has_rare, "group"))
    ).select(*_SIBLING_KEYS, "percent", step.alias("step"), is_fork.alias("is_fork"))


def _proportions_differ(left: Column, right: Column, min_z: float) -> Column:
    """Compare bad-page rates with a two-proportion z-test. False if either branch has no labels."""
    (n1, k1), (n2, k2) = (
        (b.labelled.cast("double"), b.bad.cast("double")) for b in (left, right)
    )
    n, k = n1 + n2, k1 + k2
    return (k1 * n2 - k2 * n1) ** 2 * n > min_z**2 * n1 * n2 * k * (n - k)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)
