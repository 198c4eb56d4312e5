"""Model that predicts the standard name for a vendor's column label."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from trialweave.functions.text import label_key
from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key, most_common
from trialweave.plans.landing.renaming import final_renames
from trialweave.workspace import materialize

_NGRAM_LENGTHS = (3, 4, 5, 7)

# Feature kinds in ascending priority. A lower-priority kind only breaks ties in a higher one.
_ANY_LABEL, _FRAGMENT, _KEY, _EXACT_LABEL = range(4)


def suggest_names(renames: DataFrame, cutoff: date) -> DataFrame:
    """Train on the final renames written before ``cutoff`` and predict the later ones.

    A label's features are its exact text, its normalized key (no case or punctuation), and the
    key's character n-grams, which tolerate typos. Each feature votes for its most frequent standard
    name in the training data, weighted by how reliably it predicted that name. With one vote per
    feature, the cost scales with label length and not with the number of standard names.
    """
    examples = materialize(final_renames(renames))
    is_training = col("modified_at") < lit(cutoff).cast("timestamp_ntz")
    feature_keys = ["kind", "clue"]
    feature_counts = (
        examples.filter(is_training)
        .groupBy("old_name", "standard_name")
        .count()
        .select("standard_name", "count", inline(_extract_features(col("old_name"))))
        .groupBy(*feature_keys, "standard_name")
        .agg(F.sum("count").alias("count"))
    )
    votes = feature_counts.groupBy(*feature_keys).agg(
        most_common("standard_name", "count").alias("predicted_name"),
        F.pow(F.max("count") / (F.sum("count") + 1), 2)
        .cast("decimal(9, 8)")
        .alias("weight"),
    )

    test_examples = examples.filter(~is_training)
    test_features = (
        test_examples.select("old_name")
        .distinct()
        .select("*", inline(_extract_features(col("old_name"))))
    )
    scores = (
        join_lookup(test_features, votes, feature_keys, "inner")
        .groupBy("old_name", "predicted_name", "kind")
        .agg(F.sum("weight").alias("weight"))
    )
    predictions = latest_per_key(
        scores, ["old_name"], ["kind", "weight", "predicted_name"]
    )
    return join_lookup(test_examples, predictions, ["old_name"]).select(
        "file_path", "rule_number", "old_name", "standard_name", "predicted_name"
    )


def _extract_features(label: Column) -> Column:
    def build_feature(kind: int, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("clue"))

    key = label_key(label)
    padded_key = concat(lit("^"), key, lit("$"))
    ngram_patterns = [lit(f"(?=(.{{{length}}}))") for length in _NGRAM_LENGTHS]
    ngrams = concat(
        *[regexp_extract_all(padded_key, pattern) for pattern in ngram_patterns]
    )
    return concat(
        array(
            build_feature(_EXACT_LABEL, label),
            build_feature(_KEY, key),
            build_feature(_ANY_LABEL, lit("")),
        ),
        transform(
            array_distinct(ngrams), lambda ngram: build_feature(_FRAGMENT, ngram)
        ),
    )
