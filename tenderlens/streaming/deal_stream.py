"""Incremental deal loading with Structured Streaming.

Landed deal pages are read as a file stream, and every micro-batch goes through
the parsing and checks of the batch load. What it accepts, what it rejects and a run
log row land as plain Parquet in folders named after the batch, so a batch replayed
after a crash overwrites its own files and changes nothing. The stream's checkpoint
records which files were consumed.

Accepted deliveries keep their arrival order. The deal table is their reduction
together with the stored deals, so neither the batch boundaries nor the order in which
files land change it; wins per provider and volume per month are computed from it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlens.functions import measures as M
from tenderlens.operators.merge import DEAL_COLUMNS, LAST_WINS, _stored_deals
from tenderlens.operators.normalize import parse_deals
from tenderlens.plans import ingest
from tenderlens.sources import feeds
from tenderlens.session import checkpoint_dir
from tenderlens.sources.tables import DEAL_PAGES

ACCEPTED, REJECTS, RUNS = "accepted", "rejects", "runs"
ARRIVAL_TYPE = "struct<fetched_at:timestamp,run_id:string,page:int,position:int>"


def stored_rows(stored_deals: DataFrame) -> DataFrame:
    """Stored deals as deliveries that came before any fed one."""
    first = F.struct(F.lit(0).alias("fed"), F.lit(None).cast(ARRIVAL_TYPE).alias("seq"))
    return _stored_deals(stored_deals).withColumn("arrival", first)


def fed_rows(accepted: DataFrame) -> DataFrame:
    """Accepted deliveries with their arrival order."""
    return accepted.select(
        "deal_id", "provider_stir", F.col("fetched_at").alias("scraped_at"),
        *[F.col(c) if c != "raw_data" else F.col("raw").alias("raw_data") for c in LAST_WINS],
        F.struct(F.lit(1).alias("fed"), "seq").alias("arrival"))


def reduce_deliveries(rows: DataFrame) -> DataFrame:
    """One row per deal: the first delivery keeps ``provider_stir`` and
    ``scraped_at``, the last one sets every other column."""
    found = rows.groupBy("deal_id").agg(
        F.min_by(F.struct("provider_stir", "scraped_at"), "arrival").alias("first"),
        F.max_by(F.struct(*LAST_WINS), "arrival").alias("last"))
    return found.select("deal_id", "first.*", "last.*").select(*DEAL_COLUMNS)


def current_deals(spark: SparkSession, state: str, stored_deals: DataFrame) -> DataFrame:
    """The deal table after all batches so far. Stored deals that no batch
    touches pass through without a shuffle where few deals were fed."""
    fed = spark.read.parquet(f"{state}/{ACCEPTED}").drop("batch")
    stored, ids = stored_rows(stored_deals), fed.select("deal_id").distinct()
    touched = stored.join(ids, "deal_id", "left_semi").unionByName(fed)
    return stored.join(ids, "deal_id", "left_anti").select(*DEAL_COLUMNS).unionByName(reduce_deliveries(touched))


def provider_wins(deals: DataFrame) -> DataFrame:
    """Wins and exact volume per non-NULL provider."""
    return (deals.where(F.col("provider_stir").isNotNull())
            .groupBy("provider_stir")
            .agg(F.count(F.lit(1)).alias("wins"), M.exact_volume().alias("volume")))


def monthly_volume(deals: DataFrame) -> DataFrame:
    """Tenders and exact volume per month of non-NULL deal dates."""
    return (deals.where(F.col("deal_date").isNotNull())
            .groupBy(M.month().alias("month"))
            .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume")))


def apply_batch(spark: SparkSession, pages: DataFrame, batch_id: int, state: str, stored_deals: DataFrame) -> None:
    """Write what one batch of landed pages brings: accepted deliveries, rejects
    and a run log row per run."""
    staging = stream_state_folder(spark, "parsed-batch")
    parse_deals(feeds.scan_deal_feed(pages)).write.parquet(staging)
    records = spark.read.parquet(staging)
    parsed = records.where("deal_id is not null")
    construction = parsed.where("tier is not null")
    load = ingest.DealLoad(records=records, parsed=parsed, rejects=construction.where("reason is not null"),
                           accepted=construction.where("reason is null"), deals=None, companies=None)

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{state}/{name}/batch={batch_id}")

    write(fed_rows(load.accepted), ACCEPTED)
    write(ingest.deal_rejects(load), REJECTS)
    earlier = spark.read.parquet(f"{state}/{ACCEPTED}").where(F.col("batch") < batch_id).select("deal_id")
    stats = ingest.deal_run_stats(pages, load, stored_deals.select("deal_id").unionByName(earlier))
    write(ingest.run_log_rows(stats, pages, "etender"), RUNS)


def start_deal_stream(spark: SparkSession, landing: str, state: str, checkpoint: str, stored_deals: DataFrame,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the incremental deal load over landed page files. ``landing`` is a
    folder of them, or a pattern that matches folders or files."""
    reader = spark.readStream.schema(DEAL_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Readable before the first batch, and when nothing has landed.
    no_pages = spark.createDataFrame([], DEAL_PAGES)
    nothing = fed_rows(parse_deals(feeds.scan_deal_feed(no_pages)))
    nothing.write.mode("ignore").parquet(f"{state}/{ACCEPTED}/batch=-1")

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, batch_id, state, stored_deals)

    writer = reader.parquet(landing).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's state and checkpoint under the shared
    checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
