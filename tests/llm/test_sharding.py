"""Tests for minimax shard assignment, checked against an exact reference solution."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from slotcast.llm.sharding import assign_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_records, collect_tuples


def compute_optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.maximum(best, np.abs(prefix_sums[:, None] - prefix_sums)).min(axis=1)
    return best[-1]


def assert_optimal_sharding(
    assignments: list[dict], texts: dict[int, str | None], n_shards: int
) -> None:
    assert sorted(row["doc_id"] for row in assignments) == sorted(texts)
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_content = {}
    for row in sorted(assignments, key=lambda row: row["doc_id"]):
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(content) + 16, crc32(content))
        assert shard_by_content.setdefault(content, row["shard"]) == row["shard"]
        group_sizes[content] += row["size"]
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])

    assert list(shard_by_content.values()) == sorted(shard_by_content.values())
    assert sorted(slots_by_shard) == list(range(min(n_shards, len(shard_by_content))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        list(group_sizes.values()), n_shards
    )


@pytest.mark.parametrize(
    ("n_texts", "n_copies", "n_shards", "detail"),
    [
        (600, 0, 7, 6),
        (400, 1200, 40, 128),
        (300, 40, 3, 4),
        (0, 0, 40, 128),
        (50, 0, 1, 128),
    ],
)
def test_minimizes_max_shard_size(
    spark, nothing_fits_broadcast, configure, n_texts, n_copies, n_shards, detail
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(n_texts)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.2) * 20) for n in range(n_texts)]
    texts += [*EDGE_CASE_TEXTS, *["a copy"] * n_copies]
    rng.shuffle(texts)

    sharded_df = assign_shards(
        documents(spark, enumerate(texts)), n_shards, outline_detail=detail
    )

    assert_optimal_sharding(
        collect_records(sharded_df), dict(enumerate(texts)), n_shards
    )


def test_isolates_oversized_document_and_balances_other_shards(spark):
    rows = [(n, "x" * 10**6 if n == 4 else f"{n:04}") for n in range(13)]
    sharded_df = assign_shards(documents(spark, rows), 4)
    assert [shard for _, shard in collect_tuples(sharded_df, "doc_id", "shard")] == [
        *[0] * 4,
        1,
        *[2] * 4,
        *[3] * 4,
    ]


def test_null_and_duplicate_ids_get_distinct_slots(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None), (3, "")]
    assert collect_tuples(
        assign_shards(documents(spark, rows), 3), "shard", "slot", "doc_id", "size"
    ) == [
        *[(0, 0, None, 17), (0, 1, None, 17)],
        *[(1, 0, 1, 17), (1, 1, 1, 17)],
        *[(2, 0, 2, 16), (2, 1, 3, 16)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(assign_shards(documents(spark, []), 40))
