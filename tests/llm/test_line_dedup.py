"""Tests for line-level deduplication across documents. All lines are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_leading_columns_match_sql,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs, line_dedup, sql
from trialweave.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from trialweave.session import session_settings
from trialweave.workspace import IterationCheckpointer

COOKIE_NOTICE = "This site uses cookies to remember what you like."


def brute_force_line_dedup(
    rows: list[tuple], min_length: int = 40, min_documents: int = 5
):
    """Yield each row's ID, deduplicated text, original line count and dropped line count."""

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_drop(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        canonical_id = max(doc_ids - {None}, default=None)
        return (
            len(normalize(line)) >= min_length
            and len(doc_ids) >= min_documents
            and doc_id != canonical_id
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if not should_drop(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def outcome(documents, **options):
    deduplicated_df = drop_repeated_lines(documents, **options)
    return collect_multiset(
        deduplicated_df, "doc_id", "text", "lines.n_lines", "lines.n_dropped"
    )


def test_frequent_line_is_kept_only_in_document_with_highest_id(spark):
    texts = [
        f"first\n{COOKIE_NOTICE}\n{COOKIE_NOTICE}\nlast",
        f" \t{COOKIE_NOTICE.upper()}\r\nend\n",
        COOKIE_NOTICE,
        f"{COOKIE_NOTICE}\nbetween\n{COOKIE_NOTICE}",
        f"{COOKIE_NOTICE}\n{COOKIE_NOTICE}",
        f" {COOKIE_NOTICE}",
    ]
    documents_df = create_documents_df(spark, texts)
    assert collect_multiset(
        compute_keep_bitmaps(documents_df), "doc_id", "flips"
    ) == to_multiset([(0, [1, 3]), (1, [0, 1]), (2, [0, 1]), (3, [0, 1, 2, 3])])
    expected_texts = ["first\nlast", "end\n", "", "between", *texts[4:]]
    assert collect_multiset(
        drop_repeated_lines(documents_df), "doc_id", "text"
    ) == to_multiset(enumerate(expected_texts))
    assert compute_keep_bitmaps(documents_df.filter("doc_id > 0")).isEmpty()


@pytest.mark.parametrize(
    ("batch_rows", "min_documents"), [(1, 5), (7, 5), (40, 2), (10_000, 9)]
)
def test_matches_brute_force_when_runs_span_partitions_and_batches(
    spark, as_at_scale, batch_rows, min_documents
):
    rng = random.Random(batch_rows)

    def generate_line() -> str:
        suffix = int(rng.paretovariate(0.4)) % 150
        return rng.choice(["", " ", "\x0b"]) + rng.choice("aAéÉ") + str(suffix)

    doc_ids = [None, *range(-20, 60)]
    texts = (
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(150)
    )
    rows = [(rng.choice(doc_ids), text, None) for text in texts]
    rows += [*rows[:20], (None, None, None)]
    options = {"min_length": 3 if batch_rows > 1 else 0, "min_documents": min_documents}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = outcome(create_df(spark, rows), **options)
    assert actual == to_multiset(brute_force_line_dedup(rows, **options))


def test_skewed_line_is_distributed_across_partitions_as_hashes(
    spark, as_at_scale, monkeypatch
):
    def spy_store(self, rows):
        partition_sizes.append(collect_multiset(rows.select(spark_partition_id())))
        assert "text" not in rows.columns
        return original_store(self, rows)

    partition_sizes = []
    original_store = IterationCheckpointer.store
    monkeypatch.setattr(IterationCheckpointer, "store", spy_store)
    assert (
        compute_keep_bitmaps(create_documents_df(spark, [COOKIE_NOTICE] * 4000)).count()
        == 3999
    )
    assert max(partition_sizes[1].values()) < 1500


def test_only_leading_rows_of_split_run_remain_unresolved():
    batch = pa.record_batch({"line": [b"x"] * 1000, "doc_id": range(1000, 0, -1)})
    (result_batch,) = line_dedup._scan_sorted_runs([batch], min_documents=5)
    assert (len(result_batch), result_batch["line"].null_count) == (1000, 995)


def test_counts_and_digests_match_reference_sql(spark, tmp_path):
    threshold_lines = ["🧬" * 39, "🧬" * 40, "É" * 40, "\u212a" * 40]
    texts = [
        *EDGE_CASE_TEXTS,
        *threshold_lines * 4,
        *threshold_lines[:2],
        "é" * 40,
        "k" * 40,
    ]
    edge_case_dir = write_corpus(tmp_path, documents=create_documents_df(spark, texts))
    for tables_dir in (edge_case_dir, get_sample_tables_dir("sf0.01")):
        result_df = jobs.repeated_lines(spark, tables_dir)
        assert_leading_columns_match_sql(result_df, sql.REPEATED_LINES, tables_dir)
        assert not result_df.filter("n_dropped > 0").isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join([COOKIE_NOTICE, prose(1, 20)] * 30_000)
    rows = [(i % 6 or None, COOKIE_NOTICE, None) for i in range(12)]
    rows += [(0, long_text, "web"), *[(1, text, None) for text in EDGE_CASE_TEXTS]]
    documents_df = with_conflicting_columns(create_df(spark, rows)).withColumn(
        "flips", lit(1)
    )
    assert outcome(documents_df) == to_multiset(brute_force_line_dedup(rows))
    deduplicated_df = drop_repeated_lines(documents_df)
    assert collect_multiset(deduplicated_df.drop("text", "lines")) == collect_multiset(
        documents_df.drop("text")
    )
    assert drop_repeated_lines(documents_df.limit(0)).isEmpty()
