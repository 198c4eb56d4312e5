"""License detection by ordered signature rules, in built-in expressions and without a shuffle.

A text's words are first looked up among the rules' keywords. Most texts hold few or none, so only
a handful of the patterns ever run on any one text.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from trialweave.functions.base import ColumnOrName
from trialweave.llm.expressions import let, null_to_empty
from trialweave.llm.license_rules import RULES, LicenseRule

# Digits, lower-case letters and everything beyond ASCII.
_WORD_PATTERN = r"[0-9a-z\P{ASCII}]+"

_RULE_LIST_SCHEMA = """array<struct<number: int, label: string, keywords: array<string>, pattern: string,
    priority: int, confidence: double>>"""


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    *,
    text: ColumnOrName = "text",
    into: str = "licenses",
) -> DataFrame:
    """Add the struct ``into`` with what the ``rules`` find anywhere in each text.

    - ``n_words``: runs of letters, digits and characters beyond ASCII.
    - ``detections``: every match in text order, with its ``first_word`` and ``last_word`` (from
      0), the index of its ``rule``, its ``label`` and whether it is ``suppressed``.
    - ``labels``: the sorted, distinct labels of the matches that are not.
    - ``score``: the chance that at least one of the rules behind those is right; 0 without any.

    A match is suppressed by one of higher priority that overlaps it, and by one of equal priority
    that contains it. Of matches on exactly the same words, the earlier rule's stands.

    A null text counts as empty, and a long one is held and scanned whole. Each row is scanned by
    itself, so repeated rows get equal results and an empty table stays empty. Other columns pass
    through; one named ``into`` is replaced.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan(words: Column) -> Column:
        present = array_distinct(F.filter(words, lambda word: word.isin(keywords)))
        matches = let(
            present, lambda found: _find_matches(words, _prefilter_rules(rules, found))
        )
        return let(
            let(matches, _resolve),
            lambda detections: _summarize_detections(words, detections),
        )

    return documents.withColumn(into, let(_extract_words(null_to_empty(text)), scan))


def _extract_words(text: Column) -> Column:
    # The Kelvin sign is the one character beyond ASCII whose lower case is plain ASCII.
    lowered = lower(replace(text, lit("\N{KELVIN SIGN}"), lit("\N{DEGREE SIGN}")))
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _prefilter_rules(rules: Sequence[LicenseRule], keywords: Column) -> Column:
    """The rules that have one of these keywords, with their patterns held to whole words."""
    entries = [
        {
            **asdict(rule),
            "number": number,
            "pattern": f" ({rule.lead})({rule.pattern})(?= )",
        }
        for number, rule in enumerate(rules)
    ]
    listed = when(
        size(keywords) > 0, from_json(lit(json.dumps(entries)), _RULE_LIST_SCHEMA)
    )
    return F.filter(
        listed.otherwise(array()), lambda r: arrays_overlap(r.keywords, keywords)
    )


def _find_matches(words: Column, rules: Column) -> Column:
    """All matches of the rules, sorted by place."""

    def places(marked: Column, mark: str) -> Column:
        return array_compact(
            transform(marked, lambda w, at: when(w.contains(mark), at))
        )

    def of_rule(line: Column, rule: Column) -> Column:
        def match(first: Column, last: Column) -> Column:
            return struct(
                first.alias("first_word"),
                last.alias("last_word"),
                rule.number.alias("rule"),
                *[
                    rule[field].alias(field)
                    for field in ("label", "priority", "confidence")
                ],
            )

        # No word holds an angle bracket, so these can mark where the matches begin and end.
        marked = split(ltrim(regexp_replace(line, rule.pattern, lit(" $1<$2>"))), " ")
        return let(
            marked, lambda each: zip_with(places(each, "<"), places(each, ">"), match)
        )

    def in_line(line: Column) -> Column:
        matching = F.filter(rules, lambda rule: regexp_like(line, rule.pattern))
        return sort_array(
            flatten(transform(matching, lambda rule: of_rule(line, rule)))
        )

    return let(concat(lit(" "), array_join(words, " "), lit(" ")), in_line)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other.first_word <= match.last_word) & (
        match.first_word <= other.last_word
    )
    contains = (other.first_word <= match.first_word) & (
        match.last_word <= other.last_word
    )
    same_words = (other.first_word == match.first_word) & (
        other.last_word == match.last_word
    )
    return when(
        other.priority == match.priority,
        contains & (~same_words | (other.rule < match.rule)),
    ).otherwise(overlaps & (other.priority > match.priority))


def _resolve(matches: Column) -> Column:
    """Mark the suppressed matches.

    A rule starts at most one match at a word. Matches that overlap thus lie within a known reach
    of each other in the list, and a text with very many need not compare them all.
    """
    longest = array_max(transform(matches, lambda m: m.last_word - m.first_word + 1))

    def within(reach: Column) -> Column:
        def mark(match: Column, at: Column) -> Column:
            nearby = F.slice(matches, greatest(at + 1 - reach, lit(1)), 2 * reach + 1)
            return match.withField(
                "suppressed", exists(nearby, lambda m: _suppresses(m, match))
            )

        return transform(matches, mark)

    return let(longest * size(array_distinct(matches.rule)), within)


def _summarize_detections(words: Column, detections: Column) -> Column:
    def summary(standing: Column) -> Column:
        def doubt(rule: Column) -> Column:
            return (
                1 - F.filter(standing, lambda match: match.rule == rule)[0].confidence
            )

        rules = array_distinct(standing.rule)
        return struct(
            size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(standing.label)).alias("labels"),
            (1 - aggregate(rules, lit(1.0), lambda rest, r: rest * doubt(r))).alias(
                "score"
            ),
        )

    return let(
        F.filter(detections, lambda m: ~m.suppressed & m.label.isNotNull()), summary
    )
