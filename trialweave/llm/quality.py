"""Document-level and domain-level quality filters, implemented with built-in Spark expressions.

The rules catch most of a spam site's pages, but not all. Failures are therefore aggregated by
domain, and a domain with a high failure rate has its remaining documents dropped too. Each rate is
first shrunk towards a beta prior fitted to all domains, so that a small site is not rejected
because of a few bad pages.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from trialweave.functions.base import ColumnOrName, as_column, quoted
from trialweave.llm.expressions import let, null_to_empty, unique_column_name, words
from trialweave.operators.joins import join_lookup
from trialweave.workspace import materialize

QualityRules = Mapping[str, Callable[[Column], Column]]

# Each rule is a predicate on the struct returned by ``measure``; true means the document fails.
DEFAULT_RULES: QualityRules = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 2 * m.n_repeat_words > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "capitals": lambda m: m.n_capitals > 0.4 * m.word_chars,
    "few_letters": lambda m: 2 * m.n_non_letters > m.word_chars,
}

ANY_RULE = "any_rule"

_WINDOW_WORDS = 3


def measure(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null or empty.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and the code points in them.
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a repeated word trigram.
    - ``n_capitals``, ``n_non_letters``: uppercase and non-letter characters in the words.
    """
    text = null_to_empty(text)

    def build_metrics(tokens: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(tokens),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def failed_rules(measures: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return the names of the rules that a document with the given ``measures`` fails."""
    names = [when(predicate(measures), name) for name, predicate in rules.items()]
    return array_compact(array(*names))


def evaluate_quality(
    documents: DataFrame,
    *,
    text: ColumnOrName = "text",
    domain: ColumnOrName = "source",
    rules: QualityRules = DEFAULT_RULES,
    max_failure_rate: float = 0.7,
    max_rule_rate: float = 0.6,
    columns: Sequence[str] | None = None,
    into: str = "quality",
) -> DataFrame:
    """Return the documents' ``columns`` (default: all) plus a struct of quality results named ``into``.

    The struct contains the fields of :func:`measure`, ``failed_rules``, the smoothed
    ``domain_failure_rate``, ``domain_rejected`` (see :func:`evaluate_domains`) and ``kept``. A
    document is kept if it passes every rule and its domain is not rejected.

    Null or empty text fails as too short. A document with a null domain is evaluated on the
    document-level rules only. Duplicate rows are each counted and get identical results. Empty
    input produces empty output. Columns of any name pass through, including null values; an
    existing column named ``into`` is replaced.

    Each text is measured once and in full, regardless of length, by the task that reads it. Text is
    shuffled only if the domain table is too large to broadcast, in which case adaptive query
    execution splits skewed domains.
    """
    key_col, doc_col, domain_col = (
        unique_column_name(documents, name) for name in ("domain", "own", "shared")
    )
    doc_metrics = let(
        measure(text), lambda m: m.withField("failed_rules", failed_rules(m, rules))
    )
    metrics_df = materialize(
        documents.select(
            *map(quoted, documents.columns if columns is None else columns),
            as_column(domain).cast("string").alias(key_col),
            doc_metrics.alias(doc_col),
        )
    )
    failures = metrics_df.select(
        col(key_col).alias("domain"), f"{doc_col}.failed_rules"
    )
    domains = evaluate_domains(failures, list(rules), max_failure_rate, max_rule_rate)
    lookup = domains.select(
        "domain", struct(col("rates")[ANY_RULE].alias("rate"), "rejected")
    )

    rejected = coalesce(col(domain_col).rejected, lit(False))
    quality = (
        col(doc_col)
        .withField("domain_failure_rate", col(domain_col).rate)
        .withField("domain_rejected", rejected)
        .withField("kept", (size(col(doc_col).failed_rules) == 0) & ~rejected)
    )
    joined = join_lookup(
        metrics_df, materialize(lookup.toDF(key_col, domain_col)), [key_col]
    )
    return joined.withColumn(into, quality).drop(key_col, doc_col, domain_col)


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` with ``options``, without adding columns."""
    quality_col = unique_column_name(documents, "quality")
    evaluated_df = evaluate_quality(documents, into=quality_col, **options)
    return evaluated_df.filter(col(quality_col).kept).drop(quality_col)


def evaluate_domains(
    failures: DataFrame,
    rule_names: Sequence[str],
    max_failure_rate: float,
    max_rule_rate: float,
) -> DataFrame:
    """Aggregate per-document ``failed_rules`` into one row per non-null ``domain``.

    ``rates`` holds the smoothed fraction of the domain's ``n_documents`` that fail each rule, plus
    ``any_rule``. A domain is ``rejected`` if any single rule's rate exceeds ``max_rule_rate`` or
    the overall rate exceeds ``max_failure_rate``. The observed rate must exceed the same threshold,
    so the prior can prevent a rejection but never cause one.
    """
    conditions = {name: array_contains("failed_rules", name) for name in rule_names}
    conditions[ANY_RULE] = size("failed_rules") > 0
    counts = struct(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    domains = materialize(
        failures.filter(col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count("*").alias("n_documents"), counts.alias("failures"))
    )

    n_documents = col("n_documents")
    rates = []
    rejected = lit(False)
    for name, prior in _fit_priors(domains, list(conditions)).items():
        n_failures = col("failures")[name]
        rate = (n_failures + prior.mean * prior.strength) / (
            n_documents + prior.strength
        )
        threshold = max_failure_rate if name == ANY_RULE else max_rule_rate
        rates.append(rate.alias(name))
        rejected |= least(rate, n_failures / n_documents) > threshold
    return domains.withColumns({"rates": struct(*rates), "rejected": rejected})


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a domain's failure rate, with a pseudo-count of ``strength`` documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit a beta-binomial model to the mean and variance of the domains' observed rates.

        The strength is derived from the variance in excess of sampling noise. It is clamped between
        2 and 1,000, so that a single page is never decisive and a large domain's own data dominates.
        """
        max_variance = mean * (1 - mean)
        noise = max_variance * mean_inverse_size
        strength = (
            (max_variance - variance) / (variance - noise)
            if variance > noise
            else float("inf")
        )
        return cls(mean, min(max(strength, 2.0), 1000.0))


def _fit_priors(domains: DataFrame, rule_names: Sequence[str]) -> dict[str, BetaPrior]:
    """Fit a prior per rule, weighting domains equally so that a very large one cannot dominate."""
    rates = [col("failures")[name] / col("n_documents") for name in rule_names]
    inverse_size, *moments = domains.agg(
        zeroifnull(avg(1 / col("n_documents"))),
        *[array(zeroifnull(avg(rate)), zeroifnull(var_pop(rate))) for rate in rates],
    ).first()
    return {
        name: BetaPrior.from_moments(*pair, inverse_size)
        for name, pair in zip(rule_names, moments)
    }


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts integers that pack each n-gram's hash and start index to find candidates with matching
    hashes, then compares only those candidates by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(tokens) - _WINDOW_WORDS)
    packed_ngrams = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = _filter_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, 31)
    )
    repeated = _filter_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    covered = transform(
        repeated, lambda ngram: array(*[ngram.start + i for i in range(_WINDOW_WORDS)])
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(tokens) > _WINDOW_WORDS, count).otherwise(0)
