"""Market totals for every combination of region, month and kind of work.

Deals are summed up once per combination, with a sketch of the winners. Summaries are
small and can be merged: a day's new deals are summed up by themselves and stored beside
the earlier ones, and the cube is built from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.functions import measures as M
from tenderlens.operators.enrich import canonical_region

KEYS = ("region", "month", "kind")
SKETCH_SIZE = 14  # 2 ** 14 registers: a standard error of 0.8 %


def summarise_deals(deals: DataFrame, stems=vocab.CONSTRUCTION_STEMS) -> DataFrame:
    """Tenders, volume and a sketch of the winners per canonical region, month and
    first construction stem in the description."""
    kind = F.coalesce(M.first_match([F.lower("deal_description")], [(s, s) for s in stems]), F.lit("other"))
    return (deals.select(canonical_region(F.col("region")).alias("region"), M.month().alias("month"), kind.alias("kind"), "deal_cost", "provider_stir")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume"),
                                F.hll_sketch_agg("provider_stir", F.lit(SKETCH_SIZE)).alias("winners")))


def store_summaries(deals: DataFrame, folder: str, part: str) -> None:
    """Sum up new deals and store the result as a part of its own; a part that is
    there already stays, so a repeated run adds nothing."""
    summarise_deals(deals).write.mode("ignore").parquet(f"{folder}/part={part}")


def market_cube(summaries: DataFrame) -> DataFrame:
    """All subtotals of stored summaries. ``all_regions``, ``all_months`` and
    ``all_kinds`` tell a totalled column from a NULL value."""
    flags = {"region": "all_regions", "month": "all_months", "kind": "all_kinds"}
    totals = summaries.cube(*KEYS).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()],
        F.sum("tenders").alias("tenders"), F.sum("volume").cast("decimal(28,2)").alias("volume"),
        F.hll_sketch_estimate(F.hll_union_agg("winners")).cast("double").alias("winners"))
    return totals.where("tenders is not null").select(*KEYS, *flags.values(), "tenders", "volume", "winners")
