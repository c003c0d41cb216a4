import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tallymart.llm import queries
from tallymart.llm.sharding import assign_shards, write_shards
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows


def best_contiguous_split(sizes: list[int], shards: int) -> int:
    @cache
    def minimax_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        stops = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:stop]), minimax_size(stop, remaining_shards - 1))
            for stop in stops
        )

    return minimax_size(0, shards)


def get_ordered_shard_assignments(
    spark, sizes: list[int], shards: int
) -> list[tuple[int, int]]:
    """Assign single-row groups to shards and return (size, shard) pairs in hash order."""
    groups_df = create_local_df(spark, enumerate(sizes), "doc_id long, size long")
    assigned_df = assign_shards(groups_df, shards, col("size"), col("doc_id"))
    return [
        row[1:]
        for row in rows(assigned_df.select(xxhash64(lit(0), "doc_id"), "size", "shard"))
    ]


def get_shard_sizes(assignments: list[tuple[int, int]]) -> list[int]:
    totals = Counter()
    for size, shard in assignments:
        totals[shard] += size
    return sorted(totals.values())


@pytest.mark.parametrize("seed, shards", [(1, 1), (2, 3), (3, 7)])
def test_max_shard_size_matches_optimal_contiguous_split(spark, seed, shards):
    rng = random.Random(seed)
    assignments = get_ordered_shard_assignments(
        spark, [rng.choice([0, 1, 5, 9, 30]) for _ in range(60)], shards
    )
    assert [shard for _, shard in assignments] == sorted(
        shard for _, shard in assignments
    )
    assert get_shard_sizes(assignments)[-1] == best_contiguous_split(
        [size for size, _ in assignments], shards
    )


def test_oversized_group_is_isolated_and_other_shards_stay_balanced(spark):
    *other_sizes, max_size = get_shard_sizes(
        get_ordered_shard_assignments(spark, [500] + [1] * 100, 6)
    )
    assert (max_size, len(other_sizes)) == (500, 5)
    assert other_sizes[-1] <= 25


@pytest.mark.parametrize("groups, expected", [(2, [1, 1]), (5, [1, 1, 1, 2])])
def test_shards_are_empty_only_with_fewer_groups_than_shards(spark, groups, expected):
    assert (
        get_shard_sizes(get_ordered_shard_assignments(spark, [1] * groups, 4))
        == expected
    )


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    texts = [generate_text(seed % 15, 5) for seed in range(40)]
    write_shards(make_documents_df(spark, texts), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}").to_pydict() for n in range(3)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    assert sorted(text for shard in shards for text in shard["text"]) == sorted(texts)
    assert sum(len(set(shard["text"])) for shard in shards) == 15


def test_query_balances_shards_and_colocates_duplicates(spark, sample_dir):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_sample_rows(sample_dir)
    }
    actual = queries.minimax_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = get_shard_sizes([(row.size, row.shard) for row in actual])
    assert sizes[-1] <= 1.05 * sum(sizes) / 16
