"""The streams equal batch computations, across stops, restarts, replays and
out-of-order landing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from tenderlens.sources.tables import DEAL_BIDS, Store
from tenderlens.streaming import bid_stream, deal_stream
from tests.conftest import assert_same_rows, data_dir
PAGES = pa.schema([("run_id", pa.string()), ("page", pa.int32()), ("body", pa.string()), ("fetched_at", pa.timestamp("us"))])
BIDS = pa.schema([("deal_id", pa.int64()), ("bidder_stir", pa.string()), ("offered_cost", pa.decimal128(18, 2)),
                  ("submitted_at", pa.timestamp("us"))])


def _land(rows, path, schema=PAGES):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist([r if isinstance(r, dict) else r.asDict() for r in rows], schema=schema), path)


def test_single_file_and_replayed_batch(spark, tmp_path):
    store = Store(spark, data_dir("sf0.001"))
    _land(store.deal_pages.where("page <= 3").collect(), f"{tmp_path}/pages.parquet")
    state = f"{tmp_path}/state"
    deal_stream.start_deal_stream(spark, f"{tmp_path}/pages[.]parquet", state, f"{tmp_path}/ck", store.tender_results).awaitTermination()
    once = deal_stream.current_deals(spark, state, store.tender_results).collect()
    deal_stream.apply_batch(spark, store.deal_pages.where("page <= 3"), 0, state, store.tender_results)
    assert_same_rows(once, deal_stream.current_deals(spark, state, store.tender_results).collect())


def test_bids_stream_in_late_and_split(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    hours = [(1, " 11", 0), (1, "12", 24), (1, "11 ", 49), (1, None, 72), (1, "", 73), (2, "13", 0), (2, "13", 48), (2, "13", 24), (3, "9", 240), (4, "9", 72),
             (1, "12", 24), (5, "8", None)]  # made-up bids, one landed twice
    rows = [{"deal_id": d, "bidder_stir": s, "offered_cost": None, "submitted_at": None if h is None else day + dt.timedelta(hours=h)}
            for d, s, h in hours]
    for part in (rows[4:7], rows[7:], rows[:4]):
        _land(part, f"{tmp_path}/bids/{len(os.listdir(tmp_path))}-{part[0]['deal_id']}-{len(part)}.parquet", BIDS)
        bid_stream.start_bid_stream(spark, f"{tmp_path}/bids", f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    bids = spark.read.schema(DEAL_BIDS).parquet(f"{tmp_path}/out")
    hour = lambda t: (t - day).total_seconds() / 3600
    got = {(r.deal_id, hour(r.burst_start), hour(r.burst_end), r.bids, r.bidders) for r in bid_stream.bid_bursts(bids).collect()}
    assert got == {(1, 0, 24, 2, 2), (1, 49, 73, 3, 1), (2, 0, 48, 3, 1), (3, 240, 240, 1, 1), (4, 72, 72, 1, 1)}
    quiet = {(r.deal_id, hour(r.last_bid_at), hour(r.alert_at), r.bidders) for r in bid_stream.quiet_deals(bids).collect()}
    assert quiet == {(2, 48, 216, 1), (4, 72, 240, 1)}
    assert bid_stream.quiet_deals(bids.limit(0)).count() == 0 == bid_stream.bid_bursts(bids.limit(0)).count()
