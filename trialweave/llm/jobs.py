"""Jobs that run each corpus operator on its full input table in a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). See each operator's docstring for how it handles nulls, duplicates and other edge cases.

Jobs that pass texts or packed blocks to tasks call :func:`use_small_batches` first.
"""

from collections.abc import Sequence
from datetime import date
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from trialweave import settings
from trialweave.llm import license_rules
from trialweave.llm.batches import use_small_batches
from trialweave.llm.boundaries import load_model
from trialweave.llm.expressions import null_to_empty
from trialweave.llm.hard_negatives import mine_hard_negatives
from trialweave.llm.licenses import scan_licenses
from trialweave.llm.line_dedup import drop_repeated_lines
from trialweave.llm.manifest import (
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from trialweave.llm.mixing import MixPlan, mix_sources
from trialweave.llm.quality import evaluate_quality
from trialweave.llm.search import top_k_search
from trialweave.llm.segmentation import encode_pieces
from trialweave.llm.simhash import near_duplicate_groups
from trialweave.llm.token_counts import count_tokens
from trialweave.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from trialweave.llm.urls import UrlRule, has_junk_content, classify_urls
from trialweave.llm.vectors import quantize
from trialweave.llm.vocabulary import Vocabulary
from trialweave.llm.warc import read_archives, resolve_revisits, write_archives
from trialweave.operators.sizing import repartition_for_parsing
from trialweave.workspace import new_scratch_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Document fields that a manifest hashes before the text.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars")

_IDS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning across cores if it has only a few splits."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    return repartition_for_parsing(df, _IDS[name])


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The base columns locate the common names of the MIT, Apache and GNU licenses, even where a more
    specific signature suppressed the match. ``labels`` also includes matches from the other rules.
    """
    common_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.COMMON_NAME_RULES
    ]
    scanned = scan_licenses(read_corpus_table(spark, tables, "documents"))
    base_matches = col("base")
    return (
        scanned.select("doc_id", "licenses.*")
        .withColumn(
            "base",
            F.filter("detections", lambda match: match.rule.isin(common_rule_ids)),
        )
        .select(
            "doc_id",
            "n_words",
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches.first_word).cast("long").alias("first_word"),
            array_max(base_matches.first_word).cast("long").alias("last_word"),
            _join_sorted_distinct(base_matches.label).alias("base_labels"),
            _join_sorted_distinct(concat(base_matches.label, "labels")).alias("labels"),
            "score",
        )
    )


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    use_small_batches(spark)
    train_labels = read_corpus_table(spark, tables, "labels").filter(~_is_holdout())
    return train_toxicity(read_corpus_table(spark, tables, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability. 20% are ``held_out`` for model evaluation."""
    scored = toxicity_model(spark, tables).score(
        read_corpus_table(spark, tables, "documents")
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1 and 2."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mix_sources(documents, assign_weights, share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words the training mix takes from each document, with its source's target."""
    return training_mix(read_corpus_table(spark, tables, "documents")).report()


def training_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word blocks of the training mix, by shard and slot."""
    return training_mix(read_corpus_table(spark, tables, "documents")).blocks()


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using its source as the domain."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, tables, "documents"), columns=["doc_id"]
    )
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_phrases"]))
    return evaluated.select("doc_id", "quality.*").select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        "kept",
        _join_sorted_distinct(col("failed_rules")).alias("failed_rules"),
        *["domain_failure_rate", "domain_rejected"],
    )


def archive_round_trip(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``output`` and read the records back."""
    use_small_batches(spark)
    output = output or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, tables, "pages"), output, run_date)
    captures = read_archives(spark, output, payloads=False)
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(captures.drop("url", "file"), payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to", "segments", "problem"
    )


def url_verdicts(
    spark: SparkSession, tables: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL. URL templates are learned from which pages contain junk."""
    pages = read_corpus_table(spark, tables, "pages")
    classified = classify_urls(
        pages, has_junk_content("html"), rules, columns=["page_id"]
    )
    return classified.select("page_id", "judgement.*")


def nearest_embeddings(
    spark: SparkSession, tables: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for each vector whose id is a multiple of ``query_every``."""
    use_small_batches(spark)
    embeddings = read_corpus_table(spark, tables, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its piece ids, token count and next-best segmentations."""
    encoded = encode_pieces(documents, Vocabulary.load(model_file))
    n_tokens = size("encoding.ids").cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "encoding.*")


def piece_encodings(
    spark: SparkSession, tables: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document and verify that its ids decode back to the original text."""
    use_small_batches(spark)
    return encode_documents(read_corpus_table(spark, tables, "documents"), model_file)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    use_small_batches(spark)
    groups = near_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(
    spark: SparkSession, tables: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    use_small_batches(spark)
    documents = read_corpus_table(spark, tables, "documents")
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    counts = count_tokens(documents, load_model(model_file))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def verify_received_texts(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write a manifest partitioned by language and verify each ``received_text`` against it.

    A document is ``verified`` if its Merkle proof still yields the root when the received text
    replaces the original. The manifest is written to the new directory ``output``.
    """
    use_small_batches(documents.sparkSession)
    manifest = build_manifest(
        documents,
        [*DOCUMENT_FIELDS, "text"],
        key="doc_id",
        partition="lang",
        note=leaf_digest([*DOCUMENT_FIELDS, "received_text"]),
        location=output,
    )
    return verify_proofs(manifest.prove(), leaf="note").select(
        col("key").alias("doc_id"),
        *["leaf", "subroot", "root"],
        proof_digest().alias("proof_sha256"),
        *["folded_root", "verified"],
    )


def training_triples(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_every``."""
    use_small_batches(embeddings.sparkSession)
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(
        vectors.filter(col("vec_id") % anchor_every == 0), vectors
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines shared by many documents; return line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, tables, "documents"))
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "lines.n_lines", "lines.n_dropped", digest)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _join_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
