"""Model that predicts the risk of the lab rejecting a container."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit

from trialweave.plans.lab.containers import REJECTED, SPECIMEN_KEYS
from trialweave.workspace import materialize

# Log-odds are piecewise linear in transit days between these knots, and constant after the last.
TRANSIT_KNOTS = (0, 3, 7, 14, 28)

_TRANSIT_INTERVALS = {
    f"days_to_{end}": (start, end)
    for start, end in zip(TRANSIT_KNOTS, TRANSIT_KNOTS[1:])
}
_CLASS_BUCKETS = 4096


def score_rejection_risk(containers: DataFrame, cutoff: date) -> DataFrame:
    """Train on containers received before ``cutoff`` and predict ``risk`` for later ones.

    The model is a logistic regression on transit time and specimen class. It is fitted on
    pre-aggregated counts used as weights, so training iterations never scan container rows.
    """
    received = containers.dropna(subset=["specimen_id", "specimen_status"]).select(
        *SPECIMEN_KEYS,
        "specimen_class",
        datediff("receipt_date", "collection_date").alias("transit_days"),
        (col("specimen_status") == REJECTED).alias("rejected"),
        (col("receipt_date") < cutoff).alias("in_training"),
    )
    received = materialize(received).filter(col("transit_days") >= 0)
    to_score = received.filter(~col("in_training")).drop("in_training")
    train_counts = materialize(
        received.filter("in_training")
        .groupBy("specimen_class", "transit_days", "rejected")
        .count()
    )
    outcome_counts = dict(
        train_counts.groupBy("rejected").agg(F.sum("count")).collect()
    )
    num_examples = sum(outcome_counts.values())
    if len(outcome_counts) < 2:
        # Training needs both outcomes, so fall back to the Laplace-smoothed rejection rate.
        return to_score.withColumn(
            "risk", lit((outcome_counts.get(True, 0) + 1) / (num_examples + 2))
        )

    # L2 regularization shrinks rare specimen classes toward the baseline that unseen classes get.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / num_examples, standardization=False, tol=1e-4
    )
    model = Pipeline(
        stages=[
            FeatureHasher(
                numFeatures=_CLASS_BUCKETS, inputCols=["class"], outputCol="classes"
            ),
            VectorAssembler(
                inputCols=[*_TRANSIT_INTERVALS, "classes"], outputCol="features"
            ),
            regression,
        ]
    ).fit(
        _add_features(train_counts).withColumn("label", col("rejected").cast("double"))
    )
    risk = vector_to_array(col("probability"))[1]
    return model.transform(_add_features(to_score)).select(
        *to_score.columns, risk.alias("risk")
    )


def _add_features(df: DataFrame) -> DataFrame:
    transit_features = {
        name: greatest(least("transit_days", lit(end)) - start, lit(0))
        for name, (start, end) in _TRANSIT_INTERVALS.items()
    }
    return df.withColumns(
        {**transit_features, "class": coalesce("specimen_class", lit(""))}
    )
