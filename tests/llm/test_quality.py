"""Tests for the quality rules. All low-quality texts are synthetic."""

import random
from statistics import fmean, pvariance

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_leading_columns_match_sql,
    collect_by_id,
    create_df,
    uses_only_native_operators,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs, sql
from trialweave.llm.quality import (
    BetaPrior,
    drop_low_quality,
    failed_rules,
    evaluate_quality,
    measure,
)


def test_counts_match_hand_computed_values(spark):
    text = "a b c é#\n\na b c é#\n \n \nX a b"
    counts = create_documents_df(spark, [text]).select(measure("text")).first()[0]
    assert counts.asDict() == {
        "n_words": 11,
        "word_chars": 13,
        "n_symbols": 2,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "n_capitals": 1,
        "n_non_letters": 2,
    }


def test_counts_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices("ab#é \n", k=rng.randint(0, 400))) for _ in range(200)
    ]
    documents = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *repetitive, prose(1, 200_000), "ha " * 100_000]
    )
    for tables_dir in (
        write_corpus(tmp_path, documents=documents),
        get_sample_tables_dir("sf0.01"),
    ):
        assert_leading_columns_match_sql(
            jobs.quality_verdicts(spark, tables_dir), sql.QUALITY_COUNTS, tables_dir
        )
    assert uses_only_native_operators(
        spark.read.parquet(f"{tables_dir}/documents.parquet").select(measure("text"))
    )


def test_each_rule_flags_only_its_violation(spark):
    failures_by_text = {
        prose(1): [],
        prose(1, 49): ["too_short"],
        prose(1, 40).replace("\n", " ") * 2: ["repeated_phrases"],
        prose(1) + "\nmenu" * 30: ["repeated_lines"],
        prose(1).replace(" ", "# "): ["symbols"],
        " ".join(word * 8 for word in prose(1).split()): ["word_length"],
        prose(1).upper(): ["capitals"],
        " ".join(map(str, range(1000, 1080))): ["few_letters"],
    }
    result = create_documents_df(spark, failures_by_text).withColumn(
        "failed", failed_rules(measure("text"))
    )
    assert collect_by_id(result, "failed") == dict(enumerate(failures_by_text.values()))


def test_domain_filter_rejects_spam_domain_but_not_small_noisy_domain(
    spark, as_at_scale
):
    page_counts = {f"site{i}": (18, 2) for i in range(30)}
    page_counts |= {"farm": (10, 290), "unlucky": (1, 3), None: (2, 50)}
    rows = [
        (domain, prose(i) if i < n_clean else prose(i).upper())
        for domain, (n_clean, n_low_quality) in page_counts.items()
        for i in range(n_clean + n_low_quality)
    ]
    evaluated_df = evaluate_quality(
        create_df(spark, rows, "source string, text string")
    )
    kept_counts = dict(
        evaluated_df.filter("quality.kept").groupBy("source").count().collect()
    )
    assert kept_counts == {
        domain: n for domain, (n, _) in page_counts.items() if domain != "farm"
    }
    rates = collect_by_id(evaluated_df, "quality.domain_failure_rate")
    assert (
        0.1 < rates["site0"] < rates["unlucky"] < 0.5
        and 0.9 < rates["farm"] < 290 / 300
    )
    assert rates[None] is None


def test_results_match_reference_empirical_bayes_fit(spark):
    rng = random.Random(0)
    texts = {None: prose(1), "capitals": prose(1).upper(), "too_short": "a"}
    domains = {
        f"site{n}": rng.choices(
            list(texts), [rng.random() ** 2 for _ in texts], k=1 + n % 25
        )
        for n in range(60)
    }
    rejected, posterior_rates = set(), {}
    thresholds = {
        ("capitals",): 0.6,
        ("too_short",): 0.6,
        ("capitals", "too_short"): 0.7,
    }
    for rules, threshold in thresholds.items():
        observed_rates = {
            name: fmean(outcome in rules for outcome in outcomes)
            for name, outcomes in domains.items()
        }
        mean = fmean(observed_rates.values())
        variance = pvariance(observed_rates.values())
        mean_inverse_size = fmean(1 / len(outcomes) for outcomes in domains.values())
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        for name, outcomes in domains.items():
            weight = len(outcomes) / (len(outcomes) + max(1 / correlation - 1, 2))
            posterior_rates[name] = weight * observed_rates[name] + (1 - weight) * mean
        rejected |= {
            name
            for name in domains
            if min(observed_rates[name], posterior_rates[name]) > threshold
        }

    rows = [
        (name, texts[outcome])
        for name, outcomes in domains.items()
        for outcome in outcomes
    ]
    evaluated_df = evaluate_quality(
        create_df(spark, rows, "source string, text string")
    )
    expected = [
        (name, text == texts[None] and name not in rejected) for name, text in rows
    ]
    assert (
        collect_multiset(evaluated_df, "source", "quality.kept")
        == to_multiset(expected)
        and len(rejected) > 9
    )
    assert collect_by_id(evaluated_df, "quality.domain_failure_rate") == pytest.approx(
        posterior_rates
    )


def test_beta_prior_is_recovered_from_simulated_domains():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 50_000)
    rates = rng.binomial(sizes, rng.beta(4, 16, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.05)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, prose(1), "a"), (1, prose(1), "a"), (None, prose(2), None)]
    documents = with_conflicting_columns(
        create_df(spark, [*valid_rows, (1, None, "a"), (2, "", None)])
    )
    assert collect_multiset(drop_low_quality(documents)) == collect_multiset(
        documents.filter("length(text) > 0")
    )
    assert drop_low_quality(documents.limit(0)).isEmpty()
