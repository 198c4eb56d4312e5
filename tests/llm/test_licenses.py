"""Tests for license detection. All license notices are synthetic."""

import random
import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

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
from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_multiset,
    get_sample_tables_dir,
)
from trialweave.llm import jobs, sql
from trialweave.llm.license_rules import RULES, LicenseRule
from trialweave.llm.licenses import scan_licenses

LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the GNU General\nPublic   License.": ["gpl"],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU General Public License, version 2 or (at your option) any later": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "CC BY-NC-SA 4.0; the photo is CC-BY-NC.": ["cc-by-nc", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Copyright (c) 2019 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This map is in the public domain.": ["public-domain"],
    "This map is not in the public domain.": [],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "SPDX-License-Identifier: (GPL-2.0-or-later OR X11) AND ISC": [
        "gpl-2.0-or-later",
        "isc",
    ],
    "SPDX-License-Identifier: Zlib\nWritten at Yale and MIT": ["zlib"],
    "Veröffentlicht unter der MIT-Lizenz.": ["mit"],
    "Ein Casino mit Lizenz aus Malta": [],
    "Available under the EPL 2.0, parts MPL-2.0 licensed.": ["epl-2.0", "mpl-2.0"],
    "EPL 2-0: Arsenal win": [],
    "Please submit license plates. Er kam mit dem Apache.": [],
}


def test_specific_rules_suppress_overlapping_generic_rules(spark):
    licenses_by_id = collect_by_id(
        scan_licenses(create_documents_df(spark, LICENSES_BY_NOTICE)), "licenses"
    )
    assert {
        text: licenses_by_id[doc_id].labels
        for doc_id, text in enumerate(LICENSES_BY_NOTICE)
    } == LICENSES_BY_NOTICE
    assert all(
        (0 < result.score <= 1) == bool(result.labels)
        for result in licenses_by_id.values()
    )


def test_every_rule_passes_keyword_prefilter_and_matches_reference_scan(spark):
    fast_settings = settings(phases=[Phase.generate], database=None)

    def generate_example(pattern: str, keyword: str) -> str:
        strategy = st.from_regex(pattern, fullmatch=True)
        return find(
            strategy, lambda text: keyword in text.split(), settings=fast_settings
        )

    examples = [
        generate_example(f"{r.lead}(?:{r.pattern})", keyword)
        for r in RULES
        for keyword in r.keywords
    ]
    texts = [
        " ".join(examples[start : start + 5]) for start in range(0, len(examples), 5)
    ]
    detections_by_id = collect_by_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses.detections"
    )
    for doc_id, text in enumerate(texts):
        actual = [
            (m.first_word, m.last_word, m.rule, m.suppressed)
            for m in detections_by_id[doc_id]
        ]
        assert actual == _scan_without_prefilter(text), text


def _scan_without_prefilter(text: str) -> list[tuple]:
    matches = sorted(
        (
            text.count(" ", 0, match.start(1)),
            text.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rf"(?<!\S){rule.lead}({rule.pattern})(?!\S)", text)
    )

    def suppresses(match: tuple, other: tuple) -> bool:
        span, other_span = (
            set(range(first, last + 1)) for first, last, _ in (match, other)
        )
        if RULES[match[2]].priority != RULES[other[2]].priority:
            return RULES[match[2]].priority > RULES[other[2]].priority and bool(
                span & other_span
            )
        return span > other_span or (span == other_span and match[2] < other[2])

    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    ]


def test_equal_priority_ties_use_rule_order_and_partial_overlaps_are_kept(spark):
    patterns = {"first": "a b", "second": "a b", "shifted": "b c"}
    rules = [
        LicenseRule(label, ("b",), pattern, 1, 0.5)
        for label, pattern in patterns.items()
    ]
    result = (
        scan_licenses(create_documents_df(spark, ["a b c"]), rules).first().licenses
    )
    assert (result.labels, result.score) == (["first", "shifted"], 0.75)


def test_base_columns_match_reference_sql(spark, tmp_path):
    word_boundary_texts = [
        "mit_license MIT-LICENSE mit licenses",
        "émit license, mit\u00a0license, MİT license",
    ]
    long_texts = [prose(1, 100_000) + " apache license", "MIT license! " * 20_000]
    documents_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *LICENSES_BY_NOTICE, *word_boundary_texts, *long_texts],
    )
    for tables_dir in (
        write_corpus(tmp_path, documents=documents_df),
        get_sample_tables_dir("sf0.01"),
    ):
        result_df = jobs.license_scan(spark, tables_dir)
        assert_leading_columns_match_sql(result_df, sql.LICENSE_NAME_PLACES, tables_dir)
    assert ("apache", "apache,apache-2.0") in collect_multiset(
        result_df, "base_labels", "labels"
    )
    assert uses_only_native_operators(result_df)


def test_base_columns_match_brute_force(spark, tmp_path):
    label_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    fragments = [
        "MIT ",
        "mit",
        "Apache-",
        "General\nPUBLIC ",
        "License",
        " license ",
        "é",
        "_",
        "2",
    ]
    rng, expected = random.Random(0), []
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=i % 30)) for i in range(300)),
    ]
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode().lower()
        words = bytes(
            b if b > 127 or chr(b).isalnum() else 32 for b in text_bytes
        ).split()
        label_by_position = {
            position: label
            for phrase, label in label_by_phrase.items()
            for position in range(len(words))
            if b" ".join(words[position : position + phrase.count(" ") + 1])
            == phrase.encode()
        }
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (doc_id, len(words), len(label_by_position), *position_range, labels)
        )
    result_df = jobs.license_scan(
        spark, write_corpus(tmp_path, documents=create_documents_df(spark, texts))
    )
    assert collect_multiset(result_df.drop("labels", "score")) == to_multiset(expected)


def test_preserves_input_rows_without_shuffle(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, [(None, "MIT License", None)] * 2)
    )
    scanned_df = scan_licenses(documents_df)
    assert collect_multiset(scanned_df.drop("licenses")) == collect_multiset(
        documents_df
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(documents_df.limit(0)).isEmpty()
