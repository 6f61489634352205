"""Compare bounded-load consistent hashing with a sequential reference implementation."""

import bisect
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tests.comparison import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm import queries
from tracktill.llm.sharding import assign_shards, compute_capacities, build_hash_ring


def assign_shards_sequentially(
    key_hashes: dict, num_shards: int, virtual_nodes: int, slack: float
) -> list[tuple]:
    positions, owners = zip(*build_hash_ring(num_shards, virtual_nodes))
    capacities = compute_capacities(len(key_hashes), num_shards, slack)
    loads = Counter()
    assignments = []
    ring_indices = {
        key: bisect.bisect_left(positions, key_hash) % len(owners)
        for key, key_hash in key_hashes.items()
    }
    pending = sorted(key_hashes, key=lambda key: (ring_indices[key], key_hashes[key]))
    while pending:
        available_shards, overflow = {
            s for s in range(num_shards) if loads[s] < capacities[s]
        }, []
        for key in pending:
            shard = next(
                s for s in owners[ring_indices[key] :] + owners if s in available_shards
            )
            if loads[shard] < capacities[shard]:
                assignments.append((key, shard, loads[shard]))
                loads[shard] += 1
            else:
                overflow.append(key)
        pending = overflow
    return assignments


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    slots = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots[shard].append(slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("rows", "nodes", "slack"), [(503, 2, 0), (503, 16, 0.1), (3, 1, 0)]
)
def test_assigns_keys_to_next_shard_with_capacity(spark, rows, nodes, slack):
    keys = spark.range(0, rows, 1, 4)
    expected = assign_shards_sequentially(
        dict(keys.select("id", xxhash64("id")).collect()), 5, nodes, slack
    )
    assert_same_rows(collect_rows(assign_shards(keys, 5, "id", slack, nodes)), expected)


def test_adding_shard_reassigns_few_keys(spark):
    keys = spark.range(20_000)
    before, after = (
        dict(collect_rows(assign_shards(keys, n, "id"), "id", "shard")) for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 1.6 * len(before) / 9


def test_handles_hot_key_nulls_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_long_text()]),
        *[(77, "copy")] * 40,
        *[(None, "no id")] * 9,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == docs.columns
    actual = sharded_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    assert all(row["row"] == {"row": 1} for row in actual)
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in actual], 4)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_shards_full_corpus_without_python_udfs(spark, sample):
    result = queries.document_shards(spark, sample)
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", get_query_plan(result))
    actual = result.collect()
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in actual], 16)
