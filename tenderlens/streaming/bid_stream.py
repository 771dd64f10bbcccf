"""Bids as they stream in: bursts of bids on one deal, and deals that fell quiet.

Spark's file sink lands every bid once, also when the stream stops and resumes from
its checkpoint. Both results follow from the landed bids and their own times, never
from the clock, so a bid counts however late it arrives: it may join two bursts, or
move or withdraw an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlens.sources.tables import DEAL_BIDS

GAP = dt.timedelta(hours=24)
QUIET = dt.timedelta(days=7)


def start_bid_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land published bids that have a time as Parquet under ``target``. ``landing``
    is a folder, or a pattern that matches folders or files."""
    bids = spark.readStream.schema(DEAL_BIDS).parquet(landing).where("submitted_at is not null")
    writer = bids.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start(target)


def _bidders() -> Column:
    name = F.trim(F.regexp_replace("bidder_stir", r"^\s+|\s+$", ""))
    return F.size(F.collect_set(F.when(name != "", name))).cast("long")


def bid_bursts(bids: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per deal and burst: bids of which each came at most ``gap`` after
    the one before. Equal rows are one bid."""
    reach = int(gap / dt.timedelta(microseconds=1)) + 1  # a session ends just before its gap is over
    return (bids.where("submitted_at is not null").distinct()
            .groupBy("deal_id", F.session_window("submitted_at", f"{reach} microseconds"))
            .agg(F.min("submitted_at").alias("burst_start"), F.max("submitted_at").alias("burst_end"),
                 F.count(F.lit(1)).alias("bids"), _bidders().alias("bidders"))
            .select("deal_id", "burst_start", "burst_end", "bids", "bidders"))


def quiet_deals(bids: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Deals whose last bid came at least ``quiet`` before the latest bid of all."""
    timed = bids.where("submitted_at is not null")
    last = timed.groupBy("deal_id").agg(F.max("submitted_at").alias("last_bid_at"), _bidders().alias("bidders"))
    latest = timed.agg(F.max("submitted_at").alias("latest"))  # one row
    alert = F.col("last_bid_at") + F.lit(quiet)
    return last.join(F.broadcast(latest), alert <= F.col("latest")).select("deal_id", "last_bid_at", alert.alias("alert_at"), "bidders")
