"""A model that estimates an image's magnification from its size and file type."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, get, lit, log2, when

from trialweave.functions.paths import file_extension
from trialweave.functions.slides import IMAGE_EXTENSIONS
from trialweave.sources.slide_images import with_magnification
from trialweave.workspace import materialize

# File sizes are log-bucketed in steps of about 9%. Doubling the magnification quadruples the size.
_STEPS_PER_DOUBLING = 8

_TYPE_FLAGS = {f"is_{extension[1:]}": extension for extension in IMAGE_EXTENSIONS}
_FEATURE_COLUMNS = ["size_step", *_TYPE_FLAGS]


def predict_magnification(images: DataFrame, cutoff: date) -> DataFrame:
    """Predict the magnification of every non-empty image with a decision tree.

    The model is trained on images with a known magnification that were modified before ``cutoff``.
    It is fitted on counts per size bucket and file type, so training never rescans the images.
    """
    known_magnification = when(col("outcome") == "found", col("max_magnification"))
    is_before_cutoff = col("modified_at") < lit(cutoff).cast("timestamp_ntz")
    examples = materialize(
        with_magnification(images.filter(col("size_bytes") > 0)).select(
            "file_path",
            known_magnification.alias("known_magnification"),
            (known_magnification.isNotNull() & is_before_cutoff).alias("in_training"),
            floor(log2("size_bytes") * _STEPS_PER_DOUBLING).alias("size_step"),
            file_extension("file_path").alias("extension"),
        )
    ).withColumns(
        {flag: col("extension") == value for flag, value in _TYPE_FLAGS.items()}
    )
    output_columns = ["file_path", "known_magnification", "in_training"]
    counts = (
        examples.filter("in_training")
        .groupBy(*_FEATURE_COLUMNS, "known_magnification")
        .count()
    )
    counts = materialize(counts)
    indexer = StringIndexer(inputCol="known_magnification", outputCol="label").fit(
        counts
    )
    classes = indexer.labels
    if len(classes) < 2:
        constant_prediction = lit(classes[0] if classes else None).cast("string")
        return examples.select(
            *output_columns, constant_prediction.alias("predicted_magnification")
        )

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
            DecisionTreeClassifier(weightCol="count", maxDepth=5, maxBins=128, seed=0),
        ]
    ).fit(indexer.transform(counts))
    predicted = get(lit(classes), col("prediction").cast("int"))
    return model.transform(examples).select(
        *output_columns, predicted.alias("predicted_magnification")
    )
