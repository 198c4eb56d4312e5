"""File delivery history and freshness for each dataset."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct, when

from trialweave.functions.dates import format_timestamp
from trialweave.functions.paths import file_date, file_extension
from trialweave.operators.columns import add_provenance_columns
from trialweave.operators.ordering import (
    last_non_null_before,
    running_max_before,
    add_running_aggregates,
)
from trialweave.sources.landing import (
    SNAPSHOT_ORDER,
    dataset_name,
    is_dataset_file,
    snapshots,
    with_digest,
)


def describe_files(crawled_files: DataFrame) -> DataFrame:
    """Return each crawled file's relative path, extension, size and formatted modification time."""
    return crawled_files.select(
        "file_path",
        file_extension("file_path").alias("extension"),
        "size_bytes",
        format_timestamp("modified_at").alias("modified_text"),
    )


def get_latest_snapshots(landing: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return every dataset with its snapshot count and its latest snapshot, if any.

    Raises ``FileNotFoundError`` if a ``required`` dataset has no snapshot.
    """
    snapshot = when(is_dataset_file(".csv"), struct(*SNAPSHOT_ORDER))
    latest = (
        landing.groupBy(dataset_name().alias("dataset"))
        .agg(count(snapshot).alias("snapshots"), F.max(snapshot).alias("current"))
        .dropna(subset="dataset")
    )
    if required:
        available = latest.filter(
            col("dataset").isin(*required) & (col("snapshots") > 0)
        )
        missing = set(required) - {
            row.dataset for row in available.select("dataset").collect()
        }
        if missing:
            raise FileNotFoundError(
                f"There is no snapshot in {', '.join(sorted(missing))}"
            )
    return add_provenance_columns(
        latest.select("dataset", "snapshots", "current.*")
    ).select(
        "dataset", "snapshots", "file_path", "file_name", "file_date", "modified_at"
    )


def build_delivery_report(
    landing: DataFrame, run_date: date, stale_after_days: int = 30
) -> DataFrame:
    """Summarize each dataset's delivery cadence and staleness.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    deliveries = with_digest(snapshots(landing)).select(
        "dataset",
        *SNAPSHOT_ORDER,
        col("modified_at").cast("date").alias("day"),
        file_date("file_path").alias("file_date"),
        "digest",
    )
    with_previous = add_running_aggregates(
        deliveries,
        ["dataset"],
        SNAPSHOT_ORDER,
        previous=last_non_null_before(struct("digest", "day")),
        latest_file_date=running_max_before("file_date"),
    )
    return (
        with_previous.groupBy("dataset")
        .agg(
            count("*").alias("deliveries"),
            count_if(col("digest") == col("previous.digest")).alias(
                "unchanged_resends"
            ),
            count_if(col("file_date") < col("latest_file_date")).alias("out_of_order"),
            F.max(datediff("day", "previous.day")).alias("longest_gap_days"),
            datediff(lit(run_date), F.max("day")).alias("days_since_last"),
        )
        .withColumn("is_stale", col("days_since_last") > stale_after_days)
    )
