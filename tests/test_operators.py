"""Operators checked against brute-force versions on made-up data, including a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.scan import previous_value, running_max, running_total
from ledgerline.operators.topk import top_k_per_group


def _series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(12):
        n = 400 if k == 0 else rnd.randint(1, 12)  # key 0 is a hot key spanning many buckets
        for i in range(n):
            ts = rnd.randint(0, 20) * 30_000 + (i if k == 0 else rnd.randint(0, 3) * 1000)
            rows.append((f"k{k}", ts, rnd.randint(-50, 50)))
    return spark.createDataFrame(rows, "key string, ts long, v long").distinct()


def test_previous_value_matches_lag(spark):
    df = _series(spark)
    got = previous_value(df, ["key"], ["ts", "v"], "v", "p", bucket_ms=60_000)
    w = Window.partitionBy("key").orderBy("ts", "v")
    exp = df.withColumn("p", F.lag("v").over(w))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_running_total_and_max_match_windows(spark):
    df = _series(spark, 11)
    w = Window.partitionBy("key").orderBy("ts", "v").rowsBetween(Window.unboundedPreceding, 0)
    got = running_total(df, ["key"], ["ts", "v"], "v", "t", bucket_ms=45_000)
    exp = df.withColumn("t", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(exp.collect())
    got = running_max(df, ["key"], ["ts", "v"], ["v"], ["m"], bucket_ms=45_000)
    exp = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_top_k_matches_full_sort(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 2)}", f"id{i}", rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id string, s long")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("id")], 7, "id", slices=5)
    exp = {}
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:7]
        for i, r in enumerate(ranked, 1):
            exp[(g, i)] = r[1]
    assert {(r.g, r.rank): r.id for r in got.collect()} == exp


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(f"n{rnd.randint(0, 60):02d}", f"g{rnd.randint(0, 45)}") for _ in range(70)]
    pairs += [(f"n{i:02d}", f"chain{i}") for i in range(61, 75)] + [(f"n{i + 1:02d}", f"chain{i}") for i in range(61, 74)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for n, g in pairs:
        find(n)
        by_group.setdefault(g, []).append(n)
    for nodes in by_group.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    exp = {n: (min(ns), len(ns)) for ns in comps.values() for n in ns}
    df = spark.createDataFrame(pairs, "node string, grp string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(df, "node", "grp").collect()}
    assert got == exp


def test_next_value_matches_lead(spark):
    from ledgerline.operators.scan import next_value

    df = _series(spark, 13)
    got = next_value(df, ["key"], ["ts", "v"], "v", "n", bucket_ms=60_000)
    exp = df.withColumn("n", F.lead("v").over(Window.partitionBy("key").orderBy("ts", "v")))
    assert sorted(got.collect()) == sorted(exp.collect())
