"""Values at their limits, tables in several files, and hot groups."""

import random

from pyspark.sql import functions as F

from tenderlens.functions.ranking import ordered_positions
from tenderlens.operators import graph
from tenderlens.plans import jobs, report
from tenderlens.sources.tables import Store


def test_report_counts_rows_not_lines(spark, tmp_path):
    frame = spark.createDataFrame([("one\ntwo",), ("three",)], "name string")
    got = report.write_report([report.ReportTable("market", "names", 1, frame)], f"{tmp_path}/out", "csv").collect()
    assert [r.row_count for r in got] == [2]


def test_flags_mark_potential(spark, tiny):
    flagged = jobs.flag_report_rows(spark, tiny)
    assert flagged.where("high_potential and potential > 1").count() == flagged.where("potential > 1").count() > 0
    assert flagged.where("diff is not null").count() > 0


def test_positions_ignore_other_columns(spark):
    rows = spark.range(60_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"), F.repeat(F.lit("x"), 9).alias("other"))
    got = ordered_positions(rows, "v", "k", running=["v"])
    assert got.select("position").distinct().count() == 60_000
    ordered = [(r.v, r.k) for r in got.orderBy("position").select("v", "k").collect()]
    assert ordered == sorted(ordered, key=lambda x: (-x[0], x[1]))


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(500, k) for k in range(600, 900)] + [(950, 950)]
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == {n: find(n) for n in root} and len(got) == len(root)
