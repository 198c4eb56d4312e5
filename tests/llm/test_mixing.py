"""Tests for mixing sources according to target weights."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_leading_columns_match_sql,
    create_df,
    prose,
    count_text_shuffles,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs, sql
from trialweave.llm.mixing import (
    BlockSchedule,
    mix_sources,
    permute,
    allocate_by_weight,
)


def create_traceable_documents(spark):
    """Create documents in which each word encodes its document ID and position."""
    specs = [(doc_id, "abc"[doc_id % 3], doc_id * 7 % 40) for doc_id in range(90)]
    rows = [
        (n, " ".join(f"{n}:{pos}" for pos in range(size)), source)
        for n, source, size in specs
    ]
    return create_df(spark, rows)


def test_allocate_by_weight_redistributes_excess_over_caps():
    assert allocate_by_weight(Fraction(120), [3, 1, 2, 0], [10, 500, 50, 99]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_by_weight(Fraction(120), [1, 1], [0, 20]) == [0, 20]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    index = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(index, sizes, np.full(size, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(index)
    assert size < 10 or (first != second).mean() > 0.7


def test_separately_sampled_shards_meet_quotas_and_mix_sources():
    quotas = np.array([30_000, 10_000, 0, 3])
    schedule = BlockSchedule(quotas, quotas, block_tokens=1, shard_blocks=1000, seed=0)
    offsets, counts = map(np.array, zip(*map(schedule.draw, range(schedule.n_shards))))
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert list(counts.sum(axis=1)) == [1000] * 40 + [3]
    assert 5 < counts[:-1, 0].std() < 40


def test_targets_follow_code_point_order_with_null_last(spark, tmp_path):
    sizes = {"b": 1000, "B": 100, None: 3000, "é": 1900}
    rows = [(size, prose(size, size), source) for source, size in sizes.items()]
    report = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=create_df(spark, rows))
    )
    # B would get 3/9 of 9,000 words but is capped at 200; the others split the rest 1 : 2 : 3.
    targets = {"B": 200, "b": 8800 / 6, "é": 8800 / 3, None: 4400}
    expected = {(source, target, round(target)) for source, target in targets.items()}
    assert set(collect_multiset(report, "source", "target", "taken")) == expected


def test_each_source_meets_target_on_sample_data(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    report = jobs.source_mix(spark, tables_dir)
    assert_leading_columns_match_sql(report, sql.SOURCE_SIZES, tables_dir)
    totals = (
        report.groupBy("source", "target").agg(F.sum("taken"), F.sum("size")).collect()
    )
    assert all(abs(sampled - target) <= 0.5 for _, target, sampled, _ in totals)
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row[3] for row in totals)
    )
    assert report.filter("taken > 2 * size").isEmpty()


def test_blocks_passages_and_report_are_consistent(spark, as_at_scale):
    options = {"share": 1.25, "block_tokens": 16, "shard_blocks": 20}
    mix = mix_sources(
        create_traceable_documents(spark), {"a": 5, "b": 2, "c": 1}, **options
    )
    blocks = mix.blocks().collect()
    assert sorted(b.shard * 20 + b.slot for b in blocks) == list(range(len(blocks)))
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 3

    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 2
    assert (
        Counter(w for row in mix.passages().collect() for w in row.text.split())
        == word_counts
    )
    sampled_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    # One shuffle joins texts to their placements; the other partitions the passages by shard.
    assert count_text_shuffles(mix.passages()) == count_text_shuffles(mix.blocks()) == 2
    assert (
        +Counter({row.doc_id: row.taken for row in mix.report().collect()})
        == sampled_by_doc
    )

    repartitioned_mix = mix_sources(
        create_traceable_documents(spark).repartition(7),
        {"a": 5, "b": 2, "c": 1},
        **options,
    )
    assert collect_multiset(repartitioned_mix.blocks()) == collect_multiset(
        mix.blocks()
    )


def test_outputs_follow_shard_and_slot_assignments(spark):
    documents = create_traceable_documents(spark)
    mix = mix_sources(
        documents, dict.fromkeys("abc", 1), share=2, block_tokens=8, shard_blocks=40
    )
    blocks = {(block.shard, block.slot): block for block in mix.blocks().collect()}
    assert list(blocks) == sorted(blocks)

    # Concatenating and chunking each source's documents must reproduce its blocks, once per epoch.
    layout = sorted(mix.layout.select("source", "offset", "doc_id", "size").collect())
    expected_blocks = []
    for source in "abc":
        words = [
            f"{n}:{pos}"
            for doc_source, _, n, size in layout
            if doc_source == source
            for pos in range(size)
        ]
        expected_blocks += [
            (source, tuple(words[pos : pos + 8])) for pos in range(0, len(words), 8)
        ] * 2
    assert Counter(
        (block.source, tuple(block.tokens)) for block in blocks.values()
    ) == Counter(expected_blocks)

    block_counts = Counter(
        (shard, block.source) for (shard, _), block in blocks.items()
    )
    full_shard_counts = [
        block_counts[shard, source]
        for shard in range(mix.n_shards - 1)
        for source in "abc"
    ]
    assert min(full_shard_counts) > 0 and 1.5 < np.std(full_shard_counts) < 6

    for row in mix.report().collect():
        for shard, slot, start, length in row.placements:
            words = {f"{row.doc_id}:{pos}" for pos in range(start, start + length)}
            assert words <= set(blocks[shard, slot].tokens)
        assert sum(placement.length for placement in row.placements) == row.taken

    passages = mix.passages(place="place").collect()
    assert [row.place for row in passages] == sorted(row.place for row in passages)
    assert all(
        row.text.split()[0] in blocks[tuple(row.place)].tokens for row in passages
    )
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(passages)) < 10


def test_duplicate_rows_are_sampled_individually(spark, as_at_scale):
    duplicates = create_df(spark, [(None, "r0 r1 r2 r3 r4", "a")] * 300)
    mix = mix_sources(
        create_traceable_documents(spark).union(duplicates),
        {"a": 1, "b": 1},
        share=0.5,
        block_tokens=16,
    )
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.tokens
    )
    assert (
        Counter(w for row in mix.passages().collect() for w in row.text.split())
        == word_counts
    )
    n_sampled = sum(
        row.taken for row in mix.report().filter("doc_id IS NULL").collect()
    )
    assert 0 < sum(word_counts[f"r{pos}"] for pos in range(5)) == n_sampled < 5 * 300


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [(1, prose(1), "a")] * 3
    documents = with_conflicting_columns(
        create_df(spark, [*rows, (1, prose(2, 100_000), "a")])
    )
    mix = mix_sources(documents, {None: 1, "a": 1}, share=2)
    report = mix.report().collect()
    assert len(report) == len(rows) + 1 and all(
        row.taken == 2 * row.size for row in report
    )
    non_blank_df = documents.filter(col("text").rlike(r"\S"))
    assert collect_multiset(mix.passages()) == collect_multiset(
        non_blank_df.union(non_blank_df)
    )

    empty_mix = mix_sources(documents.limit(0), {})
    assert (
        empty_mix.report().isEmpty()
        and empty_mix.passages().isEmpty()
        and empty_mix.blocks().isEmpty()
    )
