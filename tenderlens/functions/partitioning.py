"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before costly per-row work (JSON parsing,
    text matching, tokenising).

    When the input yields fewer partitions than the cluster has task slots
    (a few large files or row groups), rows are redistributed round-robin; an
    input that already has enough partitions is left as it is, so a large
    table pays no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(2 * slots)
    return df
