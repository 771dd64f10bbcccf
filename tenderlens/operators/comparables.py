"""Benchmarks among all contracts of similar size and date, without pairing them.

Every contract asks for sums over a rectangle of days and start costs. Contracts are
first added up per day and cost. Days are grouped into blocks of 1, 2, 4, ... days, and
any span of days is made of a few of them; within a block, running sums by cost answer
a cost range with two look-ups. Running sums are taken per cost band and completed by
the sums of the lower bands, so a crowded block is spread over many tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import measures as M

BANDS_PER_DOUBLING = 16
_SUMS = ("peers", "peer_start_cost", "peer_deal_cost")


def _span_blocks(first: Column, last: Column, levels: int) -> Column:
    """Blocks (``level``, ``block``) that make up the days from first to last."""
    none, parts = F.lit(None), []
    for level in range(levels):
        block = lambda number, level=level: F.struct(F.lit(level).alias("level"), number.alias("block"))
        parts += [F.when((first <= last) & (first % 2 != 0), block(first)).otherwise(none),
                  F.when((first <= last) & (last % 2 == 0), block(last)).otherwise(none)]
        first, last = F.ceil(first / 2), F.floor((last - 1) / 2)
    return F.filter(F.array(*parts), lambda p: p.isNotNull())


def comparable_contracts(deals: DataFrame, days: int = 90, spread: float = 0.2) -> DataFrame:
    """Each dated deal with a start cost next to all others at most ``days`` away
    whose start cost lies within ``spread`` of its own, limits included."""
    usable = deals.where("deal_date is not null and start_cost > 0")
    day = F.unix_date("deal_date").cast("long")
    spots = (usable.groupBy(day.alias("day"), "start_cost")
             .agg(F.count(F.lit(1)).alias("peers"), F.sum("start_cost").alias("peer_start_cost"), F.sum("deal_cost").alias("peer_deal_cost")))
    levels = (2 * days + 1).bit_length()
    exact = "decimal(24,6)"
    band = lambda cost: F.floor(F.log2(cost.cast("double")) * BANDS_PER_DOUBLING)
    cost = F.col("start_cost").cast(exact)

    # Points lie between the questions for all below the lower limit and all up to the upper one.
    points = spots.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda level: F.struct(
        level.alias("level"), F.floor(F.col("day") / F.pow(F.lit(2), level)).alias("block")))).alias("b"),
        cost.alias("cost"), F.lit(1).alias("turn"), *_SUMS)
    limits = F.array(*[F.struct((F.col("start_cost") * F.lit(Decimal(str(factor)))).cast(exact).alias("cost"), F.lit(turn).alias("turn"))
                       for factor, turn in ((round(1 - spread, 6), 0), (round(1 + spread, 6), 2))])
    asked = (spots.select("day", "start_cost", F.explode(_span_blocks(F.col("day") - days, F.col("day") + days, levels)).alias("b"), limits.alias("limits"))
             .select("b", "day", "start_cost", F.explode("limits").alias("l")).select("b", "day", "start_cost", "l.*"))
    events = (points.unionByName(asked, allowMissingColumns=True)
              .select("b.level", "b.block", band(F.col("cost")).alias("band"), "cost", "turn", "day", "start_cost", *_SUMS))
    lower = Window.partitionBy("level", "block").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    in_band = Window.partitionBy("level", "block", "band").orderBy("cost", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (events.groupBy("level", "block", "band").agg(*[F.sum(c).alias(c) for c in _SUMS])
              .select("level", "block", "band", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"lower_{c}") for c in _SUMS]))
    answers = (events.withColumns({c: F.coalesce(F.sum(c).over(in_band), F.lit(0)) for c in _SUMS}).where("turn != 1")
               .join(before, ["level", "block", "band"]))
    sign = F.col("turn") - 1
    found = answers.groupBy("day", "start_cost").agg(*[F.sum(sign * (F.col(c) + F.col(f"lower_{c}"))).alias(c) for c in _SUMS])
    return (usable.select("deal_id", day.alias("day"), "start_cost", "deal_cost").join(found, ["day", "start_cost"])
            .select("deal_id", M.discount().cast("double").alias("discount"),
                    (F.col("peers") - 1).cast("long").alias("peers"),
                    *[(F.col(f"peer_{c}") - F.col(c)).cast("decimal(38,2)").alias(f"peer_{c}") for c in ("start_cost", "deal_cost")])
            .withColumn("peer_discount", F.when(F.col("peers") > 0, ((F.col("peer_start_cost") - F.col("peer_deal_cost")).cast("double")
                                                                     / F.col("peer_start_cost").cast("double") * 100))))


COMPARABLE_CONTRACTS_SQL = """
with deals as (select * from tender_results where deal_date is not null and start_cost > 0),
peers as (
  select d.deal_id, count(p.deal_id) as peers, coalesce(sum(p.start_cost), 0) as peer_start_cost, coalesce(sum(p.deal_cost), 0) as peer_deal_cost
  from deals d left join deals p on p.deal_id != d.deal_id and p.deal_date between d.deal_date - 90 and d.deal_date + 90
    and p.start_cost between 0.8 * d.start_cost and 1.2 * d.start_cost
  group by d.deal_id)
select deal_id, ((start_cost - deal_cost)::double / start_cost::double) * 100 as discount, peers, peer_start_cost, peer_deal_cost,
  case when peers > 0 then (peer_start_cost - peer_deal_cost)::double / peer_start_cost::double * 100 end as peer_discount
from deals join peers using (deal_id)
"""
