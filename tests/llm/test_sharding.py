import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from basketwatch.llm import queries, sharding
from tests.comparing import assert_rows_equal
from tests.llm import corpora


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_one_slot_per_document(spark, corpus, documents):
    rows = queries.shard_assignments(spark, corpus).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert sorted(tuple(row[:4]) for row in rows) == sorted(expected)
    assert all(
        0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in rows
    )
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(80_000)
        .groupBy(sharding.assign_shard("id", [1, 0, 2, 5]))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 10_000, 2: 20_000, 3: 50_000}, rel=0.03)


def test_rebalancing_moves_rows_only_to_or_from_changed_shard(spark):
    def collect_moved_rows(new_weights):
        return sharding.find_moved_rows(
            spark.range(20_000), "id", [1] * 4, new_weights
        ).collect()

    moved_rows = collect_moved_rows([1] * 5)
    assert {row.new_shard for row in moved_rows} == {4} and len(
        moved_rows
    ) == pytest.approx(4000, rel=0.06)
    assert {row.shard for row in collect_moved_rows([1, 0, 1, 1])} == {1}
    assert {row.new_shard for row in collect_moved_rows([1, 1, 3, 1])} == {2}


def test_assignments_depend_only_on_keys(spark):
    def collect_assignments(df):
        return sorted(sharding.with_shards(df, "id", [1, 1, 1]).collect())

    assert collect_assignments(spark.range(500)) == collect_assignments(
        spark.range(499, -1, -1, 3).select(F.col("id").cast("int"))
    )


def test_skewed_null_key_gets_contiguous_slots(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"))
    assignments = sharding.with_shards(df, "id", [1] * 4).collect()
    assert list(
        Counter(row.shard for row in assignments if row.id is None).values()
    ) == [1000]
    assert_contiguous_slots(assignments)


def test_writes_rows_to_assigned_shards(spark, output):
    sharding.write_shards(spark.range(100), "id", [1, 1], output)
    written_df = spark.read.parquet(output)
    assert (
        written_df.count()
        == written_df.filter(
            F.col("shard") == sharding.assign_shard("id", [1, 1])
        ).count()
        == 100
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.assign_shard("id", weights)


def test_shards_and_slots_match_reference_rendezvous_hashing(spark, tmp_path):
    def hash_key(doc_id):
        return struct.pack(
            "<Q",
            42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42),
        )

    def select_shard(doc_id, num_shards):
        seed = xxhash.xxh64_intdigest(hash_key(doc_id), 42)
        hashes = [
            xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12
            for shard in range(num_shards)
        ]
        return max(
            range(num_shards),
            key=lambda shard: -1 / math.log((hashes[shard] + 0.5) / 2**52),
        )

    documents = [(i, "é" * (i % 7)) for i in range(-100, 400)] + [
        (5, "b"),
        (5, "a"),
        (5, None),
        (None, "x"),
    ]
    document_stats = [
        (key, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        for key, text in documents
    ]
    next_slot, expected = Counter(), []
    for row in sorted(
        document_stats, key=lambda row: (struct.unpack("<q", hash_key(row[0])), row[1:])
    ):
        shard = select_shard(row[0], 16)
        expected.append(
            (*row, "key", shard, next_slot[shard], select_shard(row[0], 17))
        )
        next_slot[shard] += 1
    assert_rows_equal(
        queries.shard_assignments(spark, corpora.write(tmp_path, documents=documents)),
        expected,
    )
