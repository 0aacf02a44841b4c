"""Test split points against cumulative sums, and check shard balance and ordering."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkwalk.llm import histogram, queries, sharding
from linkwalk.llm.histogram import count_cells, find_target_bins
from linkwalk.llm.sharding import content_key, shard_documents, write_shards
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import prose, make_texts_df


def assert_contiguous(sharded):
    slots = defaultdict(list)
    for shard, slot in collect_rows(sharded.select("shard", "slot")):
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return slots


def test_finds_exact_target_bins_for_clustered_and_extreme_keys(spark):
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        *[7] * 50,
        *range(300),
        *(rng.getrandbits(60) for _ in range(300)),
    ]
    rows = [(key, rng.randrange(5)) for key in keys]
    weights_df = create_local_dataframe(spark, rows, "key long, weight long")
    (root_bin,) = count_cells(weights_df)
    targets = [*range(0, root_bin.weight, 37), root_bin.weight - 1]
    for target, key_bin in zip(
        targets, find_target_bins(weights_df, root_bin, targets), strict=True
    ):
        below = [weight for key, weight in rows if key < key_bin.low]
        assert (key_bin.high, key_bin.rows_below, key_bin.weight_below) == (
            key_bin.low,
            len(below),
            sum(below),
        )
        assert key_bin.weight_below <= target < key_bin.weight_below + key_bin.weight


def test_assigns_all_edge_case_rows_to_shards(spark, corpus, corpus_folder):
    assignments = queries.shard_assignment(spark, corpus_folder)
    encoded = [(row[0], (row[1] or "").encode()) for row in corpus["documents"]]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_rows(assignments.drop("shard", "slot"), expected)
    assert set(assert_contiguous(assignments)) <= set(range(40))


def test_splits_large_duplicate_group_and_colocates_small_groups(spark):
    rng = random.Random(1)
    duplicates = [prose(rng, 10) for _ in range(700)] * 2
    sharded = shard_documents(
        make_texts_df(spark, [*duplicates, *[prose(rng, 12)] * 700, prose(rng, 40)]), 12
    )
    sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, size, shard in (
        rows := collect_rows(sharded.select("text", "size", "shard"))
    ):
        sizes[shard] += size
        shards_by_text[text].add(shard)
    assert len(sizes) == 12
    assert max(abs(size - sizes.total() / 12) for size in sizes.values()) <= max(
        row[1] for row in rows
    )
    assert all(len(shards_by_text[text]) == 1 for text in duplicates)
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "key",
    [
        "IF(doc_id % 3 = 0, 700, doc_id)",
        "CASE doc_id % 4 WHEN 0 THEN 9223372036854775807 WHEN 1 THEN NULL WHEN 2 THEN 1 ELSE doc_id END",
        "5",
    ],
    ids=["a third", "neighbours and extremes", "all"],
)
def test_splits_skewed_keys_across_shards_and_tasks_in_key_order(spark, key):
    rng = random.Random(2)
    docs = make_texts_df(spark, ["x" * rng.choice([0, 30, 84]) for _ in range(1500)])
    sharded = shard_documents(
        docs.withColumn("_tie", F.expr(key)), 6, F.col("_tie"), part_bytes=5_000
    )
    rows = sorted(
        collect_rows(
            sharded.select("shard", "slot", "_tie", "size", F.spark_partition_id())
        )
    )
    keys = [row[2] or 0 for row in rows]
    sizes = Counter()
    for shard, _, _, size, _ in rows:
        sizes[shard] += size
    assert len(rows) == 1500 and keys == sorted(keys)
    assert max(abs(sizes[shard] - sizes.total() / 6) for shard in range(6)) <= 100
    assert max(Counter(row[4] for row in rows).values()) < 120
    assert_contiguous(sharded)


def test_large_shards_are_sorted_across_partitions_and_written_in_order(
    spark, tmp_path
):
    docs = make_texts_df(spark, ["x" * 84] * 900)
    sharded = shard_documents(docs, 3, key=-F.col("doc_id"), part_bytes=10_000)
    assert (
        max(n for _, n in collect_rows(sharded.groupBy(F.spark_partition_id()).count()))
        == 100
    )
    write_shards(sharded, str(tmp_path / "shards"))
    parts = [
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("shards/*/*.parquet"))
    ]
    assert [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()] == list(
        range(899, -1, -1)
    )
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(300)
    ) * 3


def test_query_splits_sorted_documents_at_nearest_row_boundary(spark, supplied):
    keys = dict(
        collect_rows(
            queries.read_table(spark, supplied, "documents").select(
                "doc_id", content_key()
            )
        )
    )
    assignments = queries.shard_assignment(spark, supplied).select(
        "doc_id", "size", "shard", "slot"
    )
    rows = sorted(collect_rows(assignments), key=lambda row: keys[row[0]])
    total = sum(row[1] for row in rows)
    max_size = max(row[1] for row in rows)
    offset = 0
    next_slot = Counter()
    for _, size, shard, slot in rows:
        assert (
            total * shard / 40 - max_size / 2
            <= offset
            <= total * (shard + 1) / 40 + max_size / 2 - size
        )
        assert slot == next_slot[shard]
        offset, next_slot[shard] = offset + size, slot + 1


@pytest.mark.parametrize("key", [None, "IF(doc_id % 3 = 0, 700, doc_id)"])
def test_assignments_are_unchanged_when_partitions_exceed_max_splitters(
    spark, monkeypatch, key
):
    docs = make_texts_df(spark, [f"{i % 3 and i:084}" for i in range(1500)])
    expected = collect_rows(shard_documents(docs, 3, key and F.expr(key), tolerance=0))
    monkeypatch.setattr(sharding, "MAX_SPLITTERS", 12)
    sharded = shard_documents(
        docs, 3, key and F.expr(key), tolerance=0, part_bytes=4_200
    )
    assert_rows(sharded, expected)
    assert sharded.select(F.spark_partition_id()).distinct().count() > 30
    assert (
        sharded.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )


def test_bins_collected_to_driver_are_bounded_regardless_of_partition_count(
    spark, monkeypatch
):
    bin_counts = []

    def count_cells_spy(*args):
        bin_counts.append(len(bins := count_cells(*args)))
        return bins

    monkeypatch.setattr(histogram, "count_cells", count_cells_spy)
    docs = spark.range(60_000).selectExpr("id AS doc_id", "lpad(id, 84, '0') AS text")
    for n_partitions in (40, 20_000):
        shard_documents(docs, 40, part_bytes=6_000_000 // n_partitions)
    assert max(bin_counts) <= 4096 + 2 * histogram.MAX_SPLITTERS
