"""Tests for the toxicity classifier. The abusive texts defined here are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs
from trialweave.llm.toxicity import train_toxicity
from trialweave.llm.toxicity_features import (
    FEATURES,
    LEXICONS,
    PURITY_LEVELS,
    dense_features,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# These terms are not in any built-in lexicon, so the model must learn them from the labels.
SLANG = ["zorgwit", "zorgwits", "zorgwitted", "quaxx"]


def make_toxic_text(seed: int, toxic_terms: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    term_groups = [SLANG, ["idiot", "moron"], None, None, None]
    texts = [
        make_toxic_text(n, term_groups[n % 5]) if term_groups[n % 5] else prose(n)
        for n in range(400)
    ]
    labels = [(n, int(n % 5 < 2)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        create_documents_df(spark, texts),
        create_df(spark, labels, LABELS_SCHEMA),
        n_trees=5,
    )


def extract_feature_dicts(
    *texts: str | None, learned: dict | None = None
) -> list[dict]:
    rows = dense_features(pa.array(texts, pa.string()), learned or {}).to_pylist()
    return [dict(zip(FEATURES, row, strict=True)) for row in rows]


def test_features_match_reference_implementation_on_random_texts():
    normalized = {
        "1d10t": "idiot",
        "SCUM!!": "scum",
        "Kill": "kill",
        "You": "you",
        "h3llo": "hello",
    }
    normalized |= {
        word: word for word in ("damn", "your", "zorgwits", "quaxx", "a", "tree")
    }
    normalized["why?"] = "why"
    purity = {"zorgwits": 0.95, "quaxx": 0.65}
    rng = random.Random(0)
    lexicon_words = {word for words in LEXICONS.values() for word in words}
    token_lists = [
        rng.choices([*normalized, *["tree"] * (n % 9) * 20], k=n * 3) for n in range(90)
    ]

    actual = extract_feature_dicts(
        *map(", ".join, token_lists), learned={"zorgw": 0.95, "quaxx ": 0.65}
    )
    for tokens, features in zip(token_lists, actual, strict=True):
        words = [normalized[token] for token in tokens]
        levels = [1 if word in lexicon_words else purity.get(word, 0) for word in words]
        pronoun_positions = [
            pos for pos, word in enumerate(words) if word in ("you", "your")
        ]
        abuse_positions = [pos for pos, level in enumerate(levels) if level >= 0.9]
        distances = [
            min(
                (abs(pos - pronoun_pos) for pronoun_pos in pronoun_positions),
                default=999,
            )
            for pos in abuse_positions
        ]
        counts = {
            category: sum(word in lexicon for word in words)
            for category, lexicon in LEXICONS.items()
        }
        counts |= {
            f"abuse_{threshold}": sum(x >= threshold for x in levels)
            for threshold in PURITY_LEVELS
        }
        emphasis_categories = ["all_capitals", "exclamation", "punctuation_run"]
        counts |= dict.fromkeys(emphasis_categories, tokens.count("SCUM!!")) | {
            "listed": levels.count(1),
            "second_person": len(pronoun_positions),
            "aimed_abuse": sum(distance <= 4 for distance in distances),
            "masked": tokens.count("1d10t") + tokens.count("h3llo"),
            "masked_abuse": tokens.count("1d10t"),
            "capitalised": sum(token[0].isupper() for token in tokens),
            "question": tokens.count("why?"),
            "lone_letter": tokens.count("a"),
        }
        window_counts = [levels[pos : pos + 100].count(1) for pos in range(len(levels))]
        expected = {
            "listed_peak": max(window_counts, default=0),
            "second_person_closeness": max(
                (1 / distance for distance in distances if distance <= 100), default=0
            ),
        }
        for category, count in counts.items():
            expected[f"{category}_rate"] = count / max(len(words), 1)
            expected[f"{category}_recurring_rate"] = max(count - 1, 0) / max(
                len(words), 1
            )
        assert features == pytest.approx({name: expected[name] for name in FEATURES})


def test_features_match_hand_computed_values():
    texts = ["thank you", "scum, but STUPID!! You 1d1ot", None, "so zorgwitted"]
    benign, toxic, empty, slang = extract_feature_dicts(*texts, learned={"zorgw": 0.8})
    assert (
        benign["second_person_rate"] == 0.5 and benign["second_person_closeness"] == 0
    )
    assert (
        toxic["insult_rate"] == toxic["aimed_abuse_rate"] == 0.6
        and toxic["listed_peak"] == 3
    )
    assert (
        toxic["masked_abuse_rate"]
        == toxic["all_capitals_rate"]
        == toxic["exclamation_rate"]
        == 0.2
    )
    assert toxic["second_person_closeness"] == 1
    assert not any(empty.values()) and extract_feature_dicts("") == [empty]
    assert (slang["abuse_0.7_rate"], slang["abuse_0.9_rate"]) == (0.5, 0)


def test_pronoun_proximity_does_not_cross_document_boundaries():
    assert (
        extract_feature_dicts("you", "idiot", "you")[1]["second_person_closeness"] == 0
    )


def test_detects_learned_lexicon_and_obfuscated_terms_in_unseen_texts(spark, model):
    term_groups = [SLANG, ["zorgwitless"], ["loser", "scum"], ["m0r0n", "idiooot"]]
    toxic_texts = [make_toxic_text(1000 + n, term_groups[n % 4]) for n in range(40)]
    scores = collect_by_id(
        model.score(
            create_documents_df(spark, [*toxic_texts, *map(prose, range(2000, 2040))])
        ),
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(40)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS, prose(1, 200_000)] * 2]
    documents = with_conflicting_columns(
        create_df(spark, [*rows, (1, make_toxic_text(1, SLANG), "a")])
    )
    non_toxic_df = model.drop_toxic(documents)
    assert collect_multiset(non_toxic_df) == collect_multiset(
        documents.filter("doc_id IS NULL")
    )
    assert "Exchange" not in get_physical_plan(non_toxic_df)
    assert model.score(documents.limit(0)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_falls_back_to_lexicons_when_a_class_is_missing(spark, labels):
    documents = create_documents_df(spark, [prose(1), "you idiot", None])
    model = train_toxicity(documents, create_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(model.score(documents), "score") == pytest.approx(
        {0: 0, 1: 0.5 / 0.51, 2: 0}
    )


def test_held_out_labels_are_excluded_from_training(spark, monkeypatch):
    monkeypatch.setattr(jobs, "train_toxicity", lambda documents, labels: labels)
    labels = jobs.toxicity_model(spark, get_sample_tables_dir("sf0.01"))
    hash_buckets = labels.select(crc32(col("doc_id").cast("string").cast("binary")) % 5)
    assert {bucket for (bucket,) in hash_buckets.collect()} == {1, 2, 3, 4}


def test_held_out_precision_recall_and_calibration_on_sample_data(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = (
        jobs.toxicity_scores(spark, tables_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert sum((row.score - row.toxic) ** 2 for row in rows) < 0.01 * len(rows)
