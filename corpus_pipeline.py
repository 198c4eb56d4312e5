"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Any column may contain
nulls, duplicate rows are allowed, and empty input produces empty output. Each text is evaluated in
full by a single task, regardless of length. Ties are broken by id and then by a hash of the text,
so results are deterministic.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trialweave.llm import jobs
from trialweave.llm.batches import use_small_batches
from trialweave.llm.quality import drop_low_quality
from trialweave.llm.simhash import drop_near_duplicates
from trialweave.session import build_session
from trialweave.workspace import new_scratch_path, store, temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty documents always fail.
    """
    return drop_low_quality(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and arrange the rows by shard.

    A document appears once for each epoch that includes it in full, and otherwise as its sampled
    passages, which keep the document id. Documents with no words are never sampled.
    """
    passages = jobs.training_mix(docs).passages()
    if "n_chars" not in docs.columns:
        return passages
    return passages.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, validated by decoding. Null text has no ids."""
    use_small_batches(spark)
    return jobs.encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = store(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.result)
