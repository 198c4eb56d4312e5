"""Tests for URL rules and path templates, using synthetic sites."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.support import (
    PAGES_SCHEMA,
    assert_leading_columns_match_sql,
    collect_by_id,
    create_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs, sql
from trialweave.llm.urls import UrlRule, classify_urls

LABELLED_URLS_SCHEMA = "url string, bad boolean"

EXPECTED_RULE_MATCHES = {
    "http://example.net/en/1": ("example.net/en/", "allow"),
    "HTTP://A.B.EXAMPLE.NET/en/?x=/de/": ("example.net/en/", "allow"),
    "http://example.net/EN/": ("net/", "block"),
    "http://notexample.net/en/": ("net/", "block"),
    "http://example.com/de/#top": ("example.com/de/", "block"),
    "://org/fr/\nnext://example.net/": ("org/fr/", "allow"),
    "http://example.net": (None, "allow"),
    "http://example.net?/en/": (None, "allow"),
    "http://example.net:80/": (None, "allow"),
    "http://planet/": (None, "allow"),
    "http://É.example/": (None, "allow"),
    "example.net/de/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def test_longest_rule_takes_precedence_and_low_quality_sections_are_blocked(
    spark, tmp_path
):
    rows = [(url, None) for url in EXPECTED_RULE_MATCHES]
    for n in range(40):
        markup = "<script>if (a<b && c>d) {{}}</script><!-- | | --><p>&copy; {}</p>"
        rows.append(
            (f"http://a.example/news/{n}", markup.format(prose(n, 50)) + "<br>" * 50)
        )
        rows.append((f"http://a.example/win/{n}", markup.format(prose(n).upper())))
    pages = [(page_id, *row) for page_id, row in enumerate(rows)]
    tables = write_corpus(tmp_path, pages=create_df(spark, pages, PAGES_SCHEMA))
    result_df = jobs.url_verdicts(spark, tables)
    verdicts = [
        (row.rule, row.verdict) for row in result_df.orderBy("page_id").collect()
    ]
    assert verdicts == [
        *EXPECTED_RULE_MATCHES.values(),
        *[(None, "allow"), (None, "block")] * 40,
    ]
    assert_leading_columns_match_sql(result_df, sql.URL_RULE_MATCHES, tables)


def test_sample_data_matches_reference_sql(spark):
    tables = get_sample_tables_dir("sf0.01")
    assert_leading_columns_match_sql(
        jobs.url_verdicts(spark, tables), sql.URL_RULE_MATCHES, tables
    )


def test_classifies_unlabelled_urls_by_path_template(spark, as_at_scale):
    slugs = [a + b for a in "ghijk" for b in "lmnopq"]
    rows = [
        (f"x://shop/{lang}/item-{n}", n == 0)
        for lang in ("en", "de")
        for n in range(60)
    ]
    rows += [(f"x://shop/tag/{slug}", True) for slug in slugs]
    rows += [
        (f"x://blog/{slug}/{leaf}", leaf == "ads")
        for slug in slugs
        for leaf in ("ads", "bio")
    ]
    rows += [(f"x://wiki/tag/{slug}", False) for slug in slugs]
    rows += [("x://tiny/a", True), ("x://tiny/b", True)]
    expected = {
        "x://shop/de/item-999": ("/*/item-{n}", "allow"),
        "x://shop/tag/unseen": ("/tag/*", "block"),
        "x://shop/tag/sale": ("/tag/*", "allow"),
        "x://shop": ("/", "allow"),
        "x://blog/newcomer/ads": ("/*/ads", "block"),
        "x://blog/newcomer/bio": ("/*/bio", "allow"),
        "x://wiki/tag/unseen": ("/tag/*", "allow"),
        "x://wiki/tag/" + "deep/" * 5000: ("/tag" + "/*" * 5000, "allow"),
        "x://tiny/c": ("/*", "allow"),
    }
    pages_df = create_df(
        spark, rows + [(url, None) for url in expected], LABELLED_URLS_SCHEMA
    )
    rules = [UrlRule("allow", "shop", "/tag/sale")]
    actual = collect_by_id(classify_urls(pages_df, "bad", rules), "judgement")
    assert {
        url: (actual[url].template, actual[url].verdict) for url in expected
    } == expected
    assert actual["x://blog/newcomer/ads"].purity == pytest.approx(
        (30 + 4 * 30 / 64) / 34
    )


def test_merges_similar_small_sections_and_splits_deep_branches(spark):
    rows = [(f"x://wide/news/{n}", False) for n in range(2000)]
    rows += [
        (f"x://wide/{section}/{n}", True) for section in "vwxyz" for n in range(12)
    ]
    prefix = "x://deep/" + "a/b/" * 200
    rows += [(f"{prefix}spam/{n}", True) for n in range(100)]
    rows += [(f"{prefix}news/{n}", False) for n in range(15)]
    rows += [("x://trap/" + "next/" * depth, False) for depth in range(300)]
    classified_df = classify_urls(create_df(spark, rows, LABELLED_URLS_SCHEMA), "bad")
    assert set(collect_multiset(classified_df, "bad", "judgement.verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def reference_templates(pages: list[tuple], template: str = "", depth: int = 0):
    """Recursively yield (URL, label, template) for each (segments, label, URL) tuple in ``pages``."""

    def count_labels(branch: list[tuple]) -> tuple[int, int]:
        labels = [bad for _, bad, _ in branch if bad is not None]
        return len(labels), sum(labels)

    def bad_percent(segment: str) -> int:
        n_labelled, n_bad = count_labels(branches[segment])
        return 100 * n_bad // n_labelled if n_labelled else -1

    def z_squared(n1: int, k1: int, n2: int, k2: int) -> float:
        n, k = n1 + n2, k1 + k2
        return (k1 * n2 - k2 * n1) ** 2 * n / (n1 * n2 * k * (n - k) or 1)

    yield from (
        (url, bad, template or "/") for path, bad, url in pages if len(path) == depth
    )
    segments = [path[depth] for path, _, _ in pages if len(path) > depth]
    branches = defaultdict(list)
    for page in (page for page in pages if len(page[0]) > depth):
        branches[
            page[0][depth] if segments.count(page[0][depth]) >= 10 else "*"
        ].append(page)

    groups, baseline_counts = [], (0, 0)
    for _, tied_segments in groupby(sorted(branches, key=bad_percent), bad_percent):
        tied_segments = list(tied_segments)
        max_counts = max(count_labels(branches[segment]) for segment in tied_segments)
        if not groups or z_squared(*max_counts, *baseline_counts) > 9:
            groups, baseline_counts = [*groups, []], max_counts
        groups[-1] += tied_segments
        baseline_counts = (
            max_counts if max_counts[0] >= baseline_counts[0] else baseline_counts
        )

    wildcard_groups = sorted(
        (g for g in groups if len(g) > 1 or "*" in g), key=lambda g: "*" not in g
    )
    for group in groups:
        pattern = (
            group[0] if group not in wildcard_groups else f"*#{bad_percent(group[0])}"
        )
        pattern = "*" if [group] == wildcard_groups[:1] else pattern
        subtree_pages = [page for segment in group for page in branches[segment]]
        yield from reference_templates(
            subtree_pages, f"{template}/{pattern}", depth + 1
        )


def test_templates_match_reference_implementation_on_random_trees(spark):
    rng, rows, expected = random.Random(0), [], {}
    for host in "pqrstu":
        bad_rates, pages = (
            defaultdict(lambda: rng.choice([0, 0.02, 0.5, 0.95, 1, None])),
            [],
        )
        for _ in range(1200):
            path = rng.choices(
                "ghijklmn", [9, 5, 4, 3, 2, 1, 1, 0.2], k=rng.randrange(5)
            )
            bad_rate = bad_rates["".join(path[host in "pq" : 2])]
            bad = None if bad_rate is None else rng.random() < bad_rate
            pages.append((path, bad, "/".join([f"x://{host}", *path])))
        rows += [(url, bad) for _, bad, url in pages]

        assignments = list(reference_templates(pages))
        template_labels = defaultdict(list)
        for _, bad, template in assignments:
            template_labels[template] += [] if bad is None else [bad]
        host_rate = sum(map(sum, template_labels.values())) / (
            sum(map(len, template_labels.values())) + 4
        )
        for url, _, template in assignments:
            purity = (sum(template_labels[template]) + 4 * host_rate) / (
                len(template_labels[template]) + 4
            )
            expected[url] = (
                template,
                pytest.approx(purity),
                "block" if purity >= 0.8 else "allow",
            )

    actual = collect_by_id(
        classify_urls(create_df(spark, rows, LABELLED_URLS_SCHEMA), "bad"), "judgement"
    )
    assert {
        url: (j.template, j.purity, j.verdict) for url, j in actual.items()
    } == expected
    assert any("*#" in template for template, _, _ in expected.values())


def test_equal_length_rules_are_resolved_by_list_order(spark):
    rules = [UrlRule("block", "a.b", "/"), UrlRule("allow", "b", "/x/")]
    classified_df = classify_urls(
        create_df(spark, [("x://a.b/x/", None)], LABELLED_URLS_SCHEMA), "bad", rules
    )
    assert classified_df.select("judgement.rule", "judgement.verdict").first() == (
        "a.b/",
        "block",
    )


def test_handles_nulls_conflicting_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, True), ("x://a/b", None)] * 50, LABELLED_URLS_SCHEMA)
    )
    classified_df = classify_urls(pages_df, "bad")
    assert collect_multiset(
        classified_df.filter("judgement.verdict = 'allow'").drop("judgement")
    ) == collect_multiset(pages_df)
    assert classify_urls(pages_df.limit(0), "bad").isEmpty()
