"""Tests for the corpus pipeline. All low-quality and toxic texts are synthetic."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset
from trialweave.workspace import store

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, vocabulary, monkeypatch
):
    def store_spy(df, location):
        results.append(store(df, location))
        return results[-1]

    clean = {doc_id: prose(doc_id, 300) for doc_id in range(100)} | {
        None: prose(-1000, 30_000)
    }
    toxic = {n: prose(n, 300).replace(". ", " you idiot. ") for n in range(100, 140)}
    duplicates = {200 + doc_id: clean[doc_id].title() for doc_id in range(10)}
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, "buy now " * 99, prose(0).upper()], 300)
    )
    texts = [*(clean | toxic | duplicates | low_quality).items(), (5, clean[5])]
    rows = [(n, text, ["a", "b", None][(n or 0) % 3], None) for n, text in texts]
    documents = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    labels = create_df(
        spark, [(n, int(n in toxic)) for n in range(0, 140, 2)], LABELS_SCHEMA
    )
    tables_dir = write_corpus(tmp_path, documents=documents, labels=labels)

    results = [documents]
    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    assert corpus_pipeline.run(spark, tables_dir) is results[-1]
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    _, high_quality, non_toxic, deduplicated, mixed, encoded = (
        result.collect() for result in results
    )

    assert Counter(row.doc_id for row in high_quality) == Counter(
        [*clean, *toxic, *duplicates, 5]
    )
    assert Counter(row.doc_id for row in non_toxic) == Counter([*clean, *duplicates, 5])
    assert Counter(row.doc_id for row in deduplicated) == Counter([*clean])
    words_before, words_after = (
        sum(len(r.text.split()) for r in output) for output in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(
        row.text in clean[row.doc_id] and row.n_chars == len(row.text) for row in mixed
    )
    decoded = Counter(
        (row.doc_id, vocabulary.processor.decode(row.ids)) for row in encoded
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)
    assert sum(prev.text == curr.text for prev, curr in pairwise(mixed)) < 5


def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, vocabulary
):
    rows = [
        (doc_id or None, text, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    tables_dir = write_corpus(
        tmp_path, documents=documents, labels=create_df(spark, [], LABELS_SCHEMA)
    )
    non_toxic, deduplicated, mixed, encoded = (
        stage(spark, documents, tables_dir).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert to_multiset(non_toxic) == to_multiset(rows) and len(encoded) == len(rows)
    assert sorted(row.doc_id for row in deduplicated) == [
        1,
        *range(3, len(EDGE_CASE_TEXTS)),
    ]
    assert mixed and all(row.text.strip() for row in mixed)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    empty_tables = {
        "documents": create_df(spark, [], DOCUMENTS_SCHEMA),
        "labels": create_df(spark, [], LABELS_SCHEMA),
    }
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, **empty_tables))
    assert "ids" in result.columns and result.isEmpty()
