"""The history that the contractor registry's landed listings tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tenderlens.sources.feeds import scan_listing_feed, strip_ws


def bidder_rating_at_bid(bids: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rating decision in force for each bidder when it bid.

    A decision holds until the company's next one. Its period is cut into calendar
    months, and bids meet the pieces of their own month, so neither a company with very
    many bids nor one with a long history ends up in one task. Bids without a time, or
    before the first decision, have no rating.
    """
    stir = strip_ws(F.col("bidder_stir"))
    placed = (bids.select("deal_id", stir.alias("bidder_stir"), "submitted_at").where(F.length("bidder_stir").between(1, 9)).distinct()
              .withColumn("month", F.trunc("submitted_at", "month")))
    by_time = Window.partitionBy("stir").orderBy("decided_at")
    until = F.coalesce(F.lead("decided_at").over(by_time), F.greatest("decided_at", "last_bid"))
    last = bids.agg(F.max("submitted_at").alias("last_bid"))  # one row
    held = (decisions.select(strip_ws(F.col("stir")).alias("stir"), "decided_at", "decision_id", "rating_letter", "rating_score")
            .where("stir != '' and decided_at is not null").groupBy("stir", "decided_at")
            .agg(F.max_by(F.struct("rating_letter", "rating_score"), "decision_id").alias("r")).crossJoin(F.broadcast(last))
            .withColumns({"until": until, "open": F.lead("decided_at").over(by_time).isNull()})
            .select(F.col("stir").alias("bidder_stir"), "decided_at", "until", "open", "r.*", F.explode(F.sequence(
                F.trunc("decided_at", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))).alias("month")))
    bid, rating = placed.alias("b"), held.alias("r")
    in_force = ((F.col("b.bidder_stir") == F.col("r.bidder_stir")) & (F.col("b.month") == F.col("r.month"))
                & (F.col("submitted_at") >= F.col("decided_at")) & (F.col("open") | (F.col("submitted_at") < F.col("until"))))
    return bid.join(rating, in_force, "left").select("deal_id", "b.bidder_stir", "submitted_at", "rating_letter", "rating_score", "decided_at")


BIDDER_RATING_AT_BID_SQL = """
with bids as (select distinct deal_id, trim(bidder_stir) as bidder_stir, submitted_at from deal_bids where length(trim(bidder_stir)) between 1 and 9),
decisions as (select trim(stir) as stir, decided_at, rating_letter, rating_score from registry_decisions
              qualify row_number() over (partition by trim(stir), decided_at order by decision_id desc) = 1)
select deal_id, bidder_stir, submitted_at, rating_letter, rating_score, decided_at
from bids asof left join decisions on bids.bidder_stir = decisions.stir and bids.submitted_at >= decisions.decided_at
"""
