"""Bids on deals: how often companies win, and which ones keep bidding together.

A company counts once per deal, however often it revised its bid. Bids without a
usable STIR (blank, or longer than 9 characters) do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import measures as M
from tenderlens.operators.enrich import _sql_variant_case, canonical_region
from tenderlens.session import checkpoint_dir
from tenderlens.sources.feeds import strip_ws


def bidders(bids: DataFrame) -> DataFrame:
    """The distinct companies that bid on each deal: ``deal_id``, ``bidder_stir``."""
    stir = strip_ws(F.col("bidder_stir"))
    return bids.select("deal_id", stir.alias("bidder_stir")).where(F.length("bidder_stir").between(1, 9)).distinct()


def provider_win_rate(bids: DataFrame, deals: DataFrame) -> DataFrame:
    """Share of each company's bids that it won, per canonical region and month of
    the deal. Only deals with a known winner count."""
    winner = strip_ws(F.col("provider_stir"))
    decided = deals.where(winner != "").select("deal_id", winner.alias("winner"), canonical_region(F.col("region")).alias("region"),
                                               M.month().alias("month"))
    return (bidders(bids).join(decided, "deal_id")
            .groupBy("bidder_stir", "region", "month")
            .agg(F.count(F.lit(1)).alias("bids"), F.count_if(F.col("bidder_stir") == F.col("winner")).alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("bids")))


def co_bidding_pairs(bids: DataFrame, deals: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of companies that both bid on at least ``min_shared`` deals, with the
    shared deals each of them won and the overlap of their deals.

    Each company sets its ``min_shared - 1`` most crowded deals aside. Two companies
    with enough shared deals still meet in the others, so only those are joined with
    themselves; the deals set aside are then looked up for the pairs found. A deal
    that very many companies bid on so adds no pairs of occasional bidders.
    """
    checkpoint_dir(bids.sparkSession)
    entries = bidders(bids).checkpoint()
    winners = deals.select("deal_id", strip_ws(F.col("provider_stir")).alias("winner"))
    counts = ("shared_deals", "wins_a", "wins_b")

    def tally(shared: DataFrame) -> DataFrame:
        return (shared.join(winners, "deal_id", "left").groupBy("stir_a", "stir_b")
                .agg(F.count(F.lit(1)).alias("shared_deals"), F.count_if(F.col("winner") == F.col("stir_a")).alias("wins_a"),
                     F.count_if(F.col("winner") == F.col("stir_b")).alias("wins_b")))

    crowd = entries.groupBy("deal_id").agg(F.count(F.lit(1)).alias("crowd"))
    most_crowded = Window.partitionBy("bidder_stir").orderBy(F.desc("crowd"), F.desc("deal_id"))
    aside = (entries.join(crowd, "deal_id").withColumn("n", F.row_number().over(most_crowded))
             .where(F.col("n") < min_shared).select("deal_id", "bidder_stir")).checkpoint()
    others = entries.join(aside, ["deal_id", "bidder_stir"], "left_anti")
    met = tally(others.join(others.withColumnRenamed("bidder_stir", "other"), "deal_id").where(F.col("bidder_stir") < F.col("other"))
                .select("deal_id", F.col("bidder_stir").alias("stir_a"), F.col("other").alias("stir_b"))).checkpoint()

    pairs = met.select("stir_a", "stir_b")
    both_ways = pairs.toDF("bidder_stir", "other").unionByName(pairs.toDF("other", "bidder_stir"))
    looked_up = (both_ways.join(aside, "bidder_stir")
                 .join(entries.withColumnRenamed("bidder_stir", "other"), ["deal_id", "other"], "left_semi")
                 .select("deal_id", F.least("bidder_stir", "other").alias("stir_a"), F.greatest("bidder_stir", "other").alias("stir_b"))
                 .distinct())

    per_company = entries.groupBy("bidder_stir").agg(F.count(F.lit(1)).alias("deals"))
    return (met.unionByName(tally(looked_up)).groupBy("stir_a", "stir_b").agg(*[F.sum(c).alias(c) for c in counts])
            .where(F.col("shared_deals") >= min_shared)
            .join(per_company.toDF("stir_a", "deals_a"), "stir_a")
            .join(per_company.toDF("stir_b", "deals_b"), "stir_b")
            .select("stir_a", "stir_b", "shared_deals", "deals_a", "deals_b", "wins_a", "wins_b",
                    (F.col("shared_deals") / (F.col("deals_a") + F.col("deals_b") - F.col("shared_deals"))).alias("overlap")))


# Reference SQL (DuckDB dialect).

_BIDDERS_SQL = r"""
SELECT DISTINCT deal_id, regexp_replace(bidder_stir, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS bidder_stir
FROM deal_bids
WHERE length(regexp_replace(bidder_stir, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) BETWEEN 1 AND 9
"""

CO_BIDDING_PAIRS_SQL = f"""
WITH b AS ({_BIDDERS_SQL}),
n AS (SELECT bidder_stir, count(*) AS deals FROM b GROUP BY 1),
p AS (
  SELECT x.bidder_stir AS stir_a, y.bidder_stir AS stir_b, count(*) AS shared_deals,
         count(*) FILTER (WHERE trim(t.provider_stir) = x.bidder_stir) AS wins_a,
         count(*) FILTER (WHERE trim(t.provider_stir) = y.bidder_stir) AS wins_b
  FROM b x JOIN b y ON x.deal_id = y.deal_id AND x.bidder_stir < y.bidder_stir
  LEFT JOIN tender_results t ON t.deal_id = x.deal_id
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT stir_a, stir_b, shared_deals, na.deals AS deals_a, nb.deals AS deals_b, wins_a, wins_b,
       shared_deals / (na.deals + nb.deals - shared_deals) AS overlap
FROM p JOIN n na ON na.bidder_stir = stir_a JOIN n nb ON nb.bidder_stir = stir_b
"""

PROVIDER_WIN_RATE_SQL = f"""
SELECT bidder_stir, {_sql_variant_case('t.region')} AS region, strftime(t.deal_date, '%Y-%m') AS month, count(*) AS bids,
       count(*) FILTER (WHERE trim(t.provider_stir) = bidder_stir) AS wins,
       count(*) FILTER (WHERE trim(t.provider_stir) = bidder_stir) / count(*) AS win_rate
FROM ({_BIDDERS_SQL}) b JOIN tender_results t ON t.deal_id = b.deal_id
WHERE trim(t.provider_stir) <> ''
GROUP BY ALL
"""
