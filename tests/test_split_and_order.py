"""Split tagging and gap-free numbering: laws that hold at any partitioning."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators import results as res
from revlens.operators import split as sp
from revlens.operators.ordinals import assign_order


def py_bucket(review_id: str) -> int:
    return int(hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8], 16) % 100


def test_split_depends_on_id_only(spark):
    ids = [str(i) for i in range(500)] + ["é", "", "x y"]
    df = spark.createDataFrame([(i, "t", 1.0) for i in ids], "Id string, clean_text string, label double")
    one = {r["Id"]: r["split"] for r in sp.tag_split(df.repartition(1)).collect()}
    many = {r["Id"]: r["split"] for r in sp.tag_split(df.repartition(7)).collect()}
    assert one == many
    for i in ids:
        b = py_bucket(i)
        assert one[i] == ("train" if b < 80 else "validation" if b < 90 else "test")


def test_split_sizes_always_three_rows(spark):
    empty = spark.createDataFrame([], "Id string, label double, split string")
    assert [(r["split"], r["rows"]) for r in sp.split_sizes(empty).collect()] == \
        [("train", 0), ("validation", 0), ("test", 0)]


def test_assign_order_is_gap_free_and_sorted(spark):
    rows = [(str(i), i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "Id string, g int").repartition(5)
    numbered = assign_order(df, [F.col("g"), F.col("Id")], num_partitions=6).collect()
    got = sorted((r["order"], r["g"], r["Id"]) for r in numbered)
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [o for o, _, _ in got] == list(range(len(rows)))
    assert [(i, g) for _, g, i in got] == want


def test_assign_order_spreads_a_hot_key(spark):
    # One key holds most rows; the tie-breaker keeps the numbering gap-free
    # while several range partitions share the hot key.
    rows = [("hot",)] * 3000 + [(f"k{i:03d}",) for i in range(300)]
    df = spark.createDataFrame(rows, "Id string")
    numbered = assign_order(df, [F.col("Id")], num_partitions=8)
    parts = numbered.where(F.col("Id") == "hot").select(F.spark_partition_id()).distinct().count()
    out = sorted((r["order"], r["Id"]) for r in numbered.collect())
    assert [o for o, _ in out] == list(range(3300))
    assert [i for _, i in out] == sorted(i for (i,) in rows)
    assert parts > 1


def test_replay_numbering_ignores_partitioning_and_cap_only_adds(spark):
    ids = [str(i) for i in range(400)]
    df = spark.createDataFrame([(i, f"text {i}", 2.0, "P", "1", "test") for i in ids],
                               "Id string, clean_text string, label double, ProductId string, "
                               "Time string, split string")
    a = {r["order"]: r["text"] for r in res.replay_set(res.numbered_test_rows(df.repartition(1))).collect()}
    b = {r["order"]: r["text"] for r in res.replay_set(res.numbered_test_rows(df.repartition(9))).collect()}
    assert a == b
    want = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert [a[o] for o in range(len(ids))] == [f"text {i}" for i in want]
    replay = res.replay_set(res.numbered_test_rows(df))
    small = {r["order"] for r in res.capped(replay, 50).collect()}
    large = {r["order"] for r in res.capped(replay, 120).collect()}
    assert small == set(range(50)) and small < large


def test_workspace_changes_when_source_data_changes(spark, scratch_dir):
    import os
    from revlens.plans.workspace import workspace
    source = os.path.join(scratch_dir, "src")
    spark.range(3).write.parquet(os.path.join(source, "reviews.parquet"))
    first = workspace(spark, source).root
    assert workspace(spark, source).root == first
    spark.range(5).write.mode("append").parquet(os.path.join(source, "reviews.parquet"))
    assert workspace(spark, source).root != first



@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.integers(min_value=0, max_value=20), min_size=0, max_size=300),
       parts=st.integers(min_value=1, max_value=9))
def test_assign_order_property(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    rows = assign_order(df.repartition(parts), [F.col("k")], num_partitions=parts).collect()
    assert sorted(r["order"] for r in rows) == list(range(len(keys)))
    by_order = [r["k"] for r in sorted(rows, key=lambda r: r["order"])]
    assert by_order == sorted(keys)
