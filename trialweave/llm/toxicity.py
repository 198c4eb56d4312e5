"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

No fixed word list covers a corpus's languages and slang, so training also learns a lexicon from the
labels. Examples are split into folds, and each fold's features use the lexicon learned from the
other folds. These out-of-fold features avoid target leakage: the trees see lexicon hit rates as
they will be on unseen text. One fold is held out from tree training to calibrate the scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from trialweave.functions.base import ColumnOrName
from trialweave.llm.batches import map_texts, slices
from trialweave.llm.expressions import null_to_empty, to_valid_utf8, unique_column_name
from trialweave.llm.toxicity_features import (
    FEATURES,
    PURITY_LEVELS,
    count_terms,
    dense_features,
)
from trialweave.workspace import materialize

THRESHOLD = 0.5

_N_FOLDS = 4
_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 20_000

# Pseudocount of clean texts added when computing a term's purity, so that rare terms rank low.
_PURITY_SMOOTHING = 2

# Rate of built-in lexicon words that scores 0.5 in the fallback model, which has no trees.
_DEFAULT_TOXIC_RATE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by :func:`train_toxicity`. ``lexicon`` maps learned terms to their purity."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, documents: DataFrame, *, text: ColumnOrName = "text", into: str = "score"
    ) -> DataFrame:
        """Add column ``into`` with the probability that each full text is toxic, without a shuffle.

        The score depends only on the text, so duplicate rows score the same. Null text is treated
        as empty, and blank text scores 0. Empty input gives empty output. All input columns are
        preserved, including nulls, except that an existing ``into`` column is overwritten.
        """
        features_col, raw_col, calibrated_col = (
            unique_column_name(documents, n) for n in ("features", "raw", "fit")
        )
        df = documents.withColumn(
            features_col, _extract_features(to_valid_utf8(text), self.lexicon)
        )
        if self.trees is None:
            rate = col(features_col)[FEATURES.index("listed_rate")]
            df = df.withColumn(calibrated_col, rate / (rate + _DEFAULT_TOXIC_RATE))
        else:
            calibrator = self.calibration
            params = {
                calibrator.featuresCol: raw_col,
                calibrator.predictionCol: calibrated_col,
            }
            df = calibrator.transform(
                _with_raw_probability(df, self.trees, features_col, raw_col), params
            )
        score = when(null_to_empty(text).rlike(r"\S"), col(calibrated_col)).otherwise(
            0.0
        )
        return df.withColumn(into, score).drop(features_col, raw_col, calibrated_col)

    def drop_toxic(
        self,
        documents: DataFrame,
        *,
        text: ColumnOrName = "text",
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with the input schema unchanged."""
        score_col = unique_column_name(documents, "score")
        scored = self.score(documents, text=text, into=score_col)
        return scored.filter(col(score_col) < threshold).drop(score_col)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    n_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. The lexicon
    contains every term in the sample that occurs mostly in toxic documents.

    Rows with a null id or label are ignored. Duplicate ids form one example, which is toxic if any
    of its labels is. If the training examples lack either class, as with empty input, no trees are
    trained and the model falls back to scoring by the rate of built-in lexicon words.
    """
    examples = materialize(_sample_examples(documents, labels, max_examples, seed))
    is_training = col("fold") != _CALIBRATION_FOLD
    class_counts = dict(examples.filter(is_training).groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel({})

    *out_of_fold_lexicons, lexicon = _learn_lexicons(examples)
    folds = [
        examples.filter(col("fold") == fold).withColumn(
            "values", _extract_features(col("text"), fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    ]
    features_df = materialize(reduce(DataFrame.union, folds).drop("text"))

    train_df = (
        features_df.filter(is_training)
        .repartition(sum(class_counts.values()) // _EXAMPLES_PER_TASK + 1)
        .sortWithinPartitions("doc_id")
        .withColumn("features", array_to_vector("values"))
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=3, maxBins=128, stepSize=0.2, seed=seed
    )
    trees = classifier.fit(train_df)
    return ToxicityModel(
        lexicon, trees, _calibrate(trees, features_df.filter(~is_training))
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` examples. Duplicates and most near-duplicates share a fold."""
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    long_words = regexp_extract_all("text", lit(r"\S{9,}"), 0)
    min_hash = array_min(transform(long_words, lambda word: xxhash64(word)))
    return (
        documents.select("doc_id", to_valid_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(coalesce(min_hash, xxhash64("text")), lit(_N_FOLDS)))
    )


def _learn_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon for all folds."""
    clean_cols, toxic_cols = (
        [f"{kind}_{fold}" for fold in range(_N_FOLDS)] for kind in ("clean", "toxic")
    )
    count_cols = [*clean_cols, *toxic_cols]

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            label, fold = (sub_batch[name].to_numpy() for name in ("label", "fold"))
            terms, counts = count_terms(sub_batch["text"], label, fold, _N_FOLDS)
            yield pa.record_batch(
                [terms, *np.ascontiguousarray(counts.T)], ["term", *count_cols]
            )

    def sum_folds(names: list[str], excluded_fold: int | None = None) -> Column:
        return sum(
            col(name) for fold, name in enumerate(names) if fold != excluded_fold
        )

    purities = [
        sum_folds(toxic_cols, fold)
        / (
            sum_folds(toxic_cols, fold)
            + sum_folds(clean_cols, fold)
            + _PURITY_SMOOTHING
        )
        for fold in [*range(_N_FOLDS), None]
    ]
    terms = (
        examples.mapInArrow(
            count_batch_terms,
            ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter(greatest(*purities) >= min(PURITY_LEVELS))
        .select("term", array(*purities))
        .collect()
    )
    return [
        {term: purity[index] for term, purity in terms}
        for index in range(len(purities))
    ]


def _calibrate(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit the calibrator, adding points (0, 0) and (1, 1) in case the holdout lacks a class."""
    endpoints = holdout_df.sparkSession.range(2, numPartitions=1).select("id", "id")
    points = (
        _with_raw_probability(holdout_df, trees, "values", "vote")
        .select("vote", "label")
        .union(endpoints)
    )
    return IsotonicRegression(featuresCol="vote").fit(points)


def _extract_features(text: Column, lexicon: Mapping[str, float]) -> Column:
    return map_texts(text, partial(dense_features, learned=lexicon), "array<double>")


def _with_raw_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, into: str
) -> DataFrame:
    """Add the uncalibrated probability predicted from the array column ``features_col``."""
    vector_col = unique_column_name(df, "vector")
    probability_col = unique_column_name(df, "odds")
    params = {
        trees.featuresCol: vector_col,
        trees.probabilityCol: probability_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    predictions = trees.transform(
        df.withColumn(vector_col, array_to_vector(features_col)), params
    )
    return predictions.withColumn(into, vector_to_array(probability_col)[1]).drop(
        vector_col, probability_col
    )
