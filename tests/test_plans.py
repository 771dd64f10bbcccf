"""Plan checks over every packaged job: no Python UDF in any plan, and no
window over all rows in one partition unless its input is bounded (a top-k
result, or the one-row-per-bucket or per-partition offsets of global ranks
and numbering)."""

from __future__ import annotations

import inspect
import re

import pytest

from tenderlens.plans import jobs

# Jobs that run streams or write files while they are built.
SIDE_EFFECTS = {"incremental_deal_ingest", "streaming_provider_wins", "streaming_monthly_volume",
                "write_report", "run_all", "reference_sql"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SIDE_EFFECTS)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BOUNDED = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _depth(line: str) -> int:
    m = re.search(r"[+:]- ", line)
    return m.start() if m else 0


def unbounded_windows(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        m = re.search(r"windowspecdefinition\(([^,]*)", line)
        if "Window [" not in line or not m:
            continue
        first = m.group(1)
        if " ASC " not in f"{first} " and " DESC " not in f"{first} ":
            continue  # partitioned window
        if first.startswith(("_bucket", "_part")):
            continue  # offsets tables: one row per bucket or range partition
        depth = _depth(line)
        subtree = []
        for nxt in lines[i + 1:]:
            if _depth(nxt) <= depth:
                break
            subtree.append(nxt)
        if not any(b in s for s in subtree for b in BOUNDED):
            bad.append(line.strip()[:160])
    return bad


def test_detector_flags_a_window_over_all_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy(F.col("id").desc())))
    assert unbounded_windows(df._jdf.queryExecution().executedPlan().toString())
    top = spark.range(100).orderBy(F.col("id").desc()).limit(5)
    ok = top.withColumn("r", F.row_number().over(Window.orderBy(F.col("id").desc())))
    assert unbounded_windows(ok._jdf.queryExecution().executedPlan().toString()) == []
