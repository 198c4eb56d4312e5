"""Test helpers and small corpora. All texts, including abusive ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import to_multiset, get_physical_plan, collect_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  Words\r\n",
    "no\u00a0break\u2003spaces\u0085here \x1c \x00 nul",
    "ÉCOLE İstanbul \u212aelvin STRAẞE ǅ 𝐀𝐁 🧬🧬 漢字かな",
    "<s> </s> <unk> <0x41> marks",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a a a a",
    "a b c d a b c",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences and lines of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [". ", ".\n"]) for word in words
    ).strip()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, rows), struct_type))
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame, using each text's index as its ID."""
    return create_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns or need quoting."""
    base_names = """key own shared found domain features raw fit vector odds score quality size offset
        pieces part start length fingerprint group first digest shape prediction probability
        label""".split()
    names = [
        *base_names,
        *(f"_{name}" for name in base_names),
        "_lookup___key",
        "dotted.name",
        "back`tick",
    ]
    return df.withColumns({name: lit(name) for name in names})


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to a Parquet file and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(tables: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{tables}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by the DataFrame's first column."""
    return dict(df.select(df.columns[0], column).collect())


def assert_leading_columns_match_sql(df: DataFrame, sql: str, tables: str) -> None:
    """Assert that the leading columns exactly match the query's non-empty result in DuckDB."""
    connection = duckdb.connect()
    for path in Path(tables).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = connection.sql(sql)
    assert df.columns[: len(expected.columns)] == expected.columns
    assert (
        collect_multiset(df, *expected.columns)
        == to_multiset(expected.fetchall())
        != to_multiset([])
    )


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan that include the ``text`` column."""

    def count_in_subtree(node) -> int:
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        return shuffles_text + sum(map(count_in_subtree, children))

    return count_in_subtree(df._jdf.queryExecution().executedPlan().initialPlan())


def uses_only_native_operators(df: DataFrame) -> bool:
    """Return whether the physical plan uses only built-in operators, with no Python UDFs."""
    return not re.search("Arrow|Pandas|BatchEval", get_physical_plan(df))
