"""Column label analysis and schema drift detection for snapshot headers."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from trialweave.functions.text import ascii_lower, label_key
from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import last_non_null_before, add_running_aggregates
from trialweave.operators.ranking import most_common
from trialweave.operators.similarity import find_nearest_sets
from trialweave.sources.landing import (
    SNAPSHOT_ORDER,
    read_current_headers,
    match_dataset_patterns,
)
from trialweave.workspace import materialize


def headers_by_kind(
    landing: DataFrame, kinds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each dataset's current header once per ``dataset_kind`` that its name matches."""
    matching_kinds = array_compact(
        array(
            *[
                when(match_dataset_patterns(patterns), kind)
                for kind, patterns in kinds.items()
            ]
        )
    )
    headers = read_current_headers(landing.filter(array_size(matching_kinds) > 0))
    return headers.select(
        explode(matching_kinds).alias("dataset_kind"), "dataset", "file_path", "labels"
    )


def explode_labels(headers: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode headers to one row per label, with ``keep_cols`` and the label's 1-based position."""
    labels = headers.select(
        *keep_cols, posexplode("labels").alias("label_position", "label")
    )
    return labels.withColumn("label_position", col("label_position") + 1)


def count_labels(headers: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each exact label, including duplicates within a header."""
    return (
        explode_labels(headers, *group_cols)
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("occurrences"))
    )


def estimate_frequent_labels(headers: DataFrame, share: float = 0.005) -> DataFrame:
    """Estimate counts for labels with a relative frequency of at least ``share``.

    Rarer labels may be included, but none below ``share / 2``. Uses a single pass with a
    fixed-size frequent-items sketch, so rare labels are never shuffled.
    """
    # At most top_k labels can reach share / 2. Tracking 20 times as many keeps the frequency error
    # below share / 10, and the filter threshold is midway between share / 2 and share.
    top_k = math.ceil(2 / share)
    sketch = call_function("approx_top_k", col("label"), lit(top_k), lit(20 * top_k))
    return (
        explode_labels(headers)
        .agg(sketch.alias("frequent"), count("*").alias("total_labels"))
        .select(inline("frequent").alias("label", "occurrences"), "total_labels")
        .filter(col("occurrences") >= 0.75 * share * col("total_labels"))
    )


def find_spelling_variants(headers: DataFrame) -> DataFrame:
    """Find labels differing only in case, spacing or punctuation, with the most common spelling."""
    spellings = (
        count_labels(headers)
        .select("label", label_key("label").alias("label_key"), "occurrences")
        .filter(col("label_key") != "")
    )
    most_common_label = most_common("label", "occurrences")
    variant_groups = (
        spellings.groupBy("label_key")
        .agg(most_common_label.alias("usual_label"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return join_lookup(
        spellings, variant_groups.drop("spellings"), ["label_key"], "inner"
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return snapshots whose header differs from the dataset's previous non-empty header."""
    non_empty_headers = headers.filter(array_size("labels") > 0).select(
        "dataset", *SNAPSHOT_ORDER, "labels"
    )
    with_previous = add_running_aggregates(
        non_empty_headers,
        ["dataset"],
        SNAPSHOT_ORDER,
        previous=last_non_null_before(struct("file_path", "labels")),
    )
    current_labels = col("labels")
    previous_labels = col("previous.labels")
    added = array_except(current_labels, previous_labels)
    removed = array_except(previous_labels, current_labels)
    change_kind = (
        when(array_size(added) + array_size(removed) > 0, "labels")
        .when(sort_array(current_labels) != sort_array(previous_labels), "repeats")
        .otherwise("order")
    )
    return with_previous.filter(current_labels != previous_labels).select(
        "file_path",
        "dataset",
        col("previous.file_path").alias("previous_path"),
        change_kind.alias("change_kind"),
        sort_array(added).alias("added_labels"),
        sort_array(removed).alias("removed_labels"),
    )


def suggest_rule_sources(
    headers: DataFrame, renames: DataFrame, min_similarity: float = 0.4
) -> DataFrame:
    """Match each dataset without rename rules to one that has them, by header similarity.

    The nearest-neighbor search is approximate. Identical label sets are deduplicated first, on
    both the query and candidate sides.
    """
    datasets_with_renames = renames.groupBy("dataset").agg(lit(True).alias("is_donor"))
    label_set = sort_array(array_distinct(transform("labels", ascii_lower)))
    datasets = materialize(
        headers.filter(array_size("labels") > 0)
        .select("dataset", label_set.alias("members"))
        .join(datasets_with_renames, "dataset", "left")
    )
    queries = datasets.filter(col("is_donor").isNull())
    candidates = datasets.filter("is_donor")
    queries = queries.withColumn("name", sha2(to_json("members"), 256))
    matches = find_nearest_sets(
        queries.select("name", "members").distinct(),
        candidates.groupBy("members").agg(F.min("dataset").alias("name")),
    ).filter(col("similarity") >= min_similarity)
    return join_lookup(queries, matches, ["name"], "inner").select(
        "dataset", col("donor").alias("donor_dataset"), "similarity"
    )
