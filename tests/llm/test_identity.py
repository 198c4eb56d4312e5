"""Tests for deduplicating rows by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from tests.llm.support import count_text_shuffles
from tests.support import to_multiset
from trialweave.llm.identity import deduplicate_by_key


def count_aggregated_text_rows(df: DataFrame) -> int:
    """Count the shuffle records an executed query wrote for the ``first(text)`` aggregation."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        if node.nodeName() == "Exchange" and "first(text" in node.child().simpleString(
            9
        ):
            return node.metrics().apply("shuffleRecordsWritten").value()
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def create_keyed_df(spark, key_expr: str) -> DataFrame:
    df = spark.range(3000, numPartitions=4).select(
        expr(key_expr).cast("string").alias("key")
    )
    return df.withColumn("text", concat(lit("text "), "key"))


def test_skewed_key_is_shuffled_once_per_task(spark, as_at_scale):
    df = create_keyed_df(spark, "if(id % 3 = 0, 0, id)")
    deduplicated_df = deduplicate_by_key(df, "key", df.select("key"))
    expected_keys = [0, *(i for i in range(3000) if i % 3)]
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        (str(key), f"text {key}") for key in expected_keys
    )
    assert 0 < count_aggregated_text_rows(deduplicated_df) <= 8


def test_unique_rows_are_not_shuffled(spark, as_at_scale):
    df = create_keyed_df(spark, "id").repartition(2)
    assert count_text_shuffles(
        deduplicate_by_key(df, "key", df.select("key"))
    ) == count_text_shuffles(df)
