"""Global ranks and running totals without a single-partition window.

An unpartitioned window sends every row to one task. Instead, rows are first
collapsed to one row per distinct value, the distinct values are split into
ordered range buckets, running totals are taken inside each bucket, and the
totals of earlier buckets are added from a table with one row per bucket.
Only that bucket table (bounded by the bucket count) is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir

DEFAULT_BUCKETS = 64


def _bucket_of(value: Column, bounds: Sequence[float]) -> Column:
    """Index of the range bucket holding ``value`` (monotone in value)."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    v = value.cast("double")
    return F.size(F.filter(arr, lambda b: b < v))


def value_bounds(df: DataFrame, value_col: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Approximate quantile boundaries of a numeric column (``buckets - 1`` values)."""
    return many_value_bounds(df, [value_col], buckets)[value_col]


def many_value_bounds(df: DataFrame, value_cols: Sequence[str],
                      buckets: int = DEFAULT_BUCKETS) -> dict[str, list[float]]:
    """Quantile boundaries of several numeric columns in one pass over ``df``."""
    if buckets <= 1:
        return {c: [] for c in value_cols}
    probs = [i / buckets for i in range(1, buckets)]
    cols = [f"_v{i}" for i in range(len(value_cols))]
    casted = df.select(*[F.col(c).cast("double").alias(a) for c, a in zip(value_cols, cols)])
    found = casted.approxQuantile(cols, probs, 0.001)
    return {c: sorted(set(b)) for c, b in zip(value_cols, found)}


def totals_ahead(distinct_values: DataFrame, value_col: str, weights: Sequence[str],
                 descending: bool = True, buckets: int = DEFAULT_BUCKETS,
                 bounds: Sequence[float] | None = None) -> DataFrame:
    """For a table with one row per distinct, non-NULL ``value_col``, add
    ``<w>_ahead`` = sum of ``w`` over all rows strictly ahead in the order.

    Ahead means larger when ``descending``, else smaller.
    """
    if bounds is None:
        bounds = value_bounds(distinct_values, value_col, buckets)
    b = _bucket_of(F.col(value_col), bounds)
    keyed = distinct_values.withColumn("_bucket", -b if descending else b)
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    w_in = (Window.partitionBy("_bucket").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for w in weights:
        keyed = keyed.withColumn(f"_{w}_in", F.sum(w).over(w_in) - F.col(w))
    per_bucket = keyed.groupBy("_bucket").agg(*[F.sum(w).alias(f"_{w}_tot") for w in weights])
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", *[F.coalesce(F.sum(f"_{w}_tot").over(w_off), F.lit(0)).alias(f"_{w}_off")
                     for w in weights])
    out = keyed.join(F.broadcast(offsets), "_bucket")
    for w in weights:
        out = out.withColumn(f"{w}_ahead", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    return out.drop("_bucket", *[f"_{w}_in" for w in weights], *[f"_{w}_off" for w in weights])


def rank_lookup(df: DataFrame, value_col: str, out_col: str, descending: bool = True,
                buckets: int = DEFAULT_BUCKETS,
                bounds: Sequence[float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Lookup tables for a gapped rank of ``value_col``: one row per distinct
    non-NULL value with its rank, and a one-row table with the rank of NULLs
    (after every non-NULL value)."""
    counts = (df.select(value_col).where(F.col(value_col).isNotNull())
              .groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))
    ranked = totals_ahead(counts, value_col, ["_n"], descending, buckets, bounds)
    ranks = ranked.select(F.col(value_col).alias(f"_{out_col}_v"), (F.col("_n_ahead") + 1).alias(f"_{out_col}_r"))
    null_rank = counts.agg((F.coalesce(F.sum("_n"), F.lit(0)) + 1).alias(f"_{out_col}_nr"))
    return ranks, null_rank


def gapped_ranks(df: DataFrame, specs: Sequence[tuple[str, str, bool]],
                 buckets: int = DEFAULT_BUCKETS, rows: DataFrame | None = None) -> DataFrame:
    """Add one gapped rank column per ``(value_col, out_col, descending)`` to
    ``rows``, a part of ``df`` (default: all of it).

    A rank is 1 + the number of rows with a strictly better value; NULL values
    rank after every non-NULL value, tied among themselves (5, 5, 3 rank
    1, 1, 3). Every lookup is built from ``df`` itself, so adding a rank does
    not recompute the earlier ones.
    """
    out = df if rows is None else rows
    all_bounds = many_value_bounds(df, [v for v, _, _ in specs], buckets)
    for value_col, out_col, descending in specs:
        ranks, null_rank = rank_lookup(df, value_col, out_col, descending, buckets, all_bounds[value_col])
        out = (out.join(ranks, out[value_col] == ranks[f"_{out_col}_v"], "left")
               .crossJoin(F.broadcast(null_rank))
               .withColumn(out_col, F.coalesce(F.col(f"_{out_col}_r"), F.col(f"_{out_col}_nr")).cast("int"))
               .drop(f"_{out_col}_v", f"_{out_col}_r", f"_{out_col}_nr"))
    return out


def gapped_rank(df: DataFrame, value_col: str, out_col: str, descending: bool = True,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add one gapped rank column (see :func:`gapped_ranks`)."""
    return gapped_ranks(df, [(value_col, out_col, descending)], buckets)


def ordered_positions(df: DataFrame, value_col: str, tie_col: str, out_col: str = "position",
                      running: Sequence[str] = (), descending: bool = True,
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``value_col`` (then ``tie_col`` ascending) and add
    running sums ``<c>_running`` of each column in ``running``, up to and
    including the row. ``value_col`` must be non-NULL.

    Rows are range-partitioned on the whole order (value and tie-break), so
    even a value shared by a large share of rows is split over tasks. Each
    partition numbers its rows; the counts and sums of earlier partitions
    (one row per partition) are added from a broadcast offsets table. The
    partitioned rows are written first (a reliable checkpoint), so both branches
    see the same ranges whatever columns they read.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    order = [F.col(value_col).desc() if descending else F.col(value_col).asc(), F.col(tie_col).asc()]
    parts = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_part").orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumn("_rn", F.row_number().over(w))
    for c in running:
        local = local.withColumn(f"_{c}_in", F.sum(c).over(w_run))
    totals = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_{c}_t") for c in running])
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"_{c}_t").over(w_off), F.lit(0)).alias(f"_{c}_off") for c in running])
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(out_col, (F.col("_n_off") + F.col("_rn")).cast("int"))
    for c in running:
        out = out.withColumn(f"{c}_running", F.col(f"_{c}_off") + F.col(f"_{c}_in"))
    return out.drop("_part", "_rn", "_n_off", *[f"_{c}_in" for c in running], *[f"_{c}_off" for c in running])
