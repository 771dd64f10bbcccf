"""Who competes with whom, and signs that they don't: distances between companies
over shared deals, screening of deals, and shifts in the level of discounts."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import measures as M
from tenderlens.operators.bidding import bidders, co_bidding_pairs
from tenderlens.operators.enrich import canonical_region
from tenderlens.session import checkpoint_dir
from tenderlens.sources.feeds import strip_ws


def company_distance(bids: DataFrame, stir: str) -> DataFrame:
    """Links between the focal company and every company it can reach; two companies
    are linked when both bid on a deal.

    The search goes level by level from company to deal to company. Every deal is
    followed once, so no pairs of its bidders are listed, however many there are.
    """
    checkpoint_dir(bids.sparkSession)
    entries = bidders(bids).checkpoint()
    reached = entries.where(F.col("bidder_stir") == stir).select(F.col("bidder_stir").alias("stir"), F.lit(0).alias("distance")).distinct().checkpoint()
    newest, followed, distance = reached, entries.select("deal_id").limit(0), 0
    while not newest.isEmpty():
        distance += 1
        deals = (entries.join(newest.select(F.col("stir").alias("bidder_stir")), "bidder_stir", "left_semi").select("deal_id").distinct()
                 .join(followed, "deal_id", "left_anti").checkpoint())
        newest = (entries.join(deals, "deal_id", "left_semi").select(F.col("bidder_stir").alias("stir")).distinct()
                  .join(reached, "stir", "left_anti").withColumn("distance", F.lit(distance)).checkpoint())
        followed, reached = followed.unionByName(deals), reached.unionByName(newest)
    return reached


def tender_risk_report(deals: DataFrame, bids: DataFrame, min_overlap: float = 0.3) -> DataFrame:
    """Deals with at least one sign of unfair competition, and which:

    * ``above_estimate``: the contract costs more than estimated;
    * ``bidding_ring``: another bidder and the winner keep bidding for the same deals;
    * ``lower_offer_lost``: another company offered less than the contract costs;
    * ``single_bidder``: only one company took part.
    """
    winner = strip_ws(F.col("provider_stir"))
    won = deals.select("deal_id", "deal_cost", winner.alias("winner")).where("winner != ''")
    offers = bids.select("deal_id", strip_ws(F.col("bidder_stir")).alias("rival"), "offered_cost").where(F.length("rival").between(1, 9))
    pairs = co_bidding_pairs(bids, deals).where(F.col("overlap") >= min_overlap).select("stir_a", "stir_b").checkpoint()
    rings = pairs.toDF("winner", "rival").unionByName(pairs.toDF("rival", "winner")).withColumn("ring", F.lit(True))
    beaten = (offers.join(won, "deal_id").where("rival != winner").join(rings, ["winner", "rival"], "left").groupBy("deal_id")
              .agg(F.bool_or(F.coalesce("ring", F.lit(False))).alias("ring"), F.bool_or(F.col("offered_cost") < F.col("deal_cost")).alias("lower")))
    flags = {"above_estimate": (F.col("start_cost") > 0) & (F.col("deal_cost") > F.col("start_cost")), "bidding_ring": F.col("ring"),
             "lower_offer_lost": F.col("lower"), "single_bidder": F.col("participants_count") == 1}
    return (deals.join(beaten, "deal_id", "left").withColumn("flags", F.array_compact(F.array(*[F.when(c, name) for name, c in flags.items()])))
            .where(F.size("flags") > 0).select("deal_id", "deal_date", "customer_name", "provider_stir", "deal_cost", "flags"))


def split_levels(values: list[float], least: int = 3, penalty: float = 3.0) -> list[int]:
    """Where to split a series into periods of one level each: the first places of all
    periods but the first. Squared distances from the periods' means are weighed against
    ``penalty * ln(n)`` variances for each split; ties go to fewer, then earlier splits."""
    n, whole = len(values), [round(v * 10 ** 6) for v in values]  # whole numbers keep sums exact
    sums, squares = [0], [0]
    for v in whole:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(i: int, k: int) -> float:
        return ((k - i) * (squares[k] - squares[i]) - (sums[k] - sums[i]) ** 2) / (k - i) / 10 ** 12

    price = penalty * math.log(n) * spread(0, n) / n if n else 0.0
    best: dict[int, tuple[float, int, list[int]]] = {0: (-price, 0, [])}
    for k in range(1, n + 1):
        starts = [i for i in best if k - i >= least] or ([0] if k == n else [])
        found = [(best[i][0] + price + spread(i, k), best[i][1] + 1, best[i][2] + [i]) for i in starts]
        if found:
            best[k] = min(found, key=lambda f: (round(f[0], 9), f[1], f[2]))
    return best[n][2][1:] if n else []


def discount_level_shifts(deals: DataFrame) -> DataFrame:
    """Periods in which each region's mean monthly discount stayed at one level."""
    series = (deals.where("deal_date is not null and start_cost > 0")
              .groupBy(canonical_region(F.col("region")).alias("region"), M.month().alias("month"))
              .agg(F.round(F.avg(M.discount().cast("double")), 6).alias("discount")))

    def periods(months: pd.DataFrame) -> pd.DataFrame:  # one row per month
        months = months.sort_values("month")
        first = [0, *split_levels(months["discount"].tolist())]
        parts = [months.iloc[i:k] for i, k in zip(first, [*first[1:], len(months)])]
        return pd.DataFrame([(p["region"].iloc[0], number, p["month"].iloc[0], p["month"].iloc[-1], len(p), p["discount"].mean())
                             for number, p in enumerate(parts, 1)], columns=["region", "period", "from_month", "to_month", "months", "avg_discount"])

    return series.groupBy("region").applyInPandas(
        periods, "region string, period int, from_month string, to_month string, months int, avg_discount double")
