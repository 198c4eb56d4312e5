"""Tests that corpus jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest
from pyspark.sql.functions import col

from tests.losses import losing_shuffles
from tests.support import collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs


def mixed_passages(spark, tables):
    return jobs.training_mix(
        jobs.read_corpus_table(spark, tables, "documents")
    ).passages()


def verified_documents(spark, tables):
    documents = jobs.read_corpus_table(spark, tables, "documents")
    return jobs.verify_received_texts(
        documents.withColumn("received_text", col("text"))
    )


def mined_triples(spark, tables):
    return jobs.training_triples(jobs.read_corpus_table(spark, tables, "embeddings"))


JOBS = [
    *[
        mixed_passages,
        jobs.near_duplicates,
        jobs.nearest_embeddings,
        jobs.archive_round_trip,
    ],
    *[verified_documents, mined_triples, jobs.repeated_lines],
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_loss(spark, job):
    tables = get_sample_tables_dir("sf0.01")
    with losing_shuffles(spark) as recomputed:
        actual = collect_multiset(job(spark, tables))
    assert recomputed and actual == collect_multiset(job(spark, tables))
