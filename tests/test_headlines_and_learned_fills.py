"""Headline figures, seeds and report counts against values worked out by hand, and
learned regions and company types on rows that follow a known rule."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tenderlens.operators import market
from tenderlens.plans import jobs, report
from tenderlens.sources import tables

AS_OF = dt.date(2025, 7, 1)


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def deal(i, cost, start, day, stir="300000001", bidders=2, **more):
    return dict(deal_id=i, deal_cost=Decimal(cost), start_cost=Decimal(start), deal_date=day, provider_stir=stir,
                participants_count=bidders, **more)


def test_headline_figures(spark):
    deals = rows_of(spark, tables.TENDER_RESULTS, [
        deal(1, "2000000000000", "2000000000000", dt.date(2020, 1, 1)),
        deal(2, "900000000", "1000000000", dt.date(2025, 5, 1), bidders=3),
        deal(3, "600000050", "750000062.50", dt.date(2025, 6, 1), "300000002", 2)])
    companies = rows_of(spark, tables.COMPANIES, [dict(stir=str(k), rating_letter=x) for k, x in enumerate(["A", "A", "", None, "BB"])])
    got = market.market_kpis(deals, companies, AS_OF).first().asDict()
    assert got == {
        "total_volume_all": 2_001_500_000_050, "tenders_recent": 2, "unique_winners_recent": 2, "total_volume_recent": 1_500_000_050,
        "avg_deal_size_recent": 750_000_025, "avg_discount_recent": Decimal("15.00"), "avg_participants_recent": Decimal("2.5"),
        "rating_letters": 3, "share_of_recent": 15_000_000, "total_volume_all_label": "2.00 трлн UZS",
        "total_volume_recent_label": "1.5 млрд UZS", "avg_deal_size_recent_label": "750 млн UZS"}


def test_report_manifest_counts_rows(spark):
    some = [report.ReportTable("a", "x", 1, spark.range(7)), report.ReportTable("a", "y", 2, spark.range(0))]
    assert [tuple(r) for r in report.manifest(some).orderBy("position").collect()] == [("a", "x", 1, 7), ("a", "y", 2, 0)]


def test_whole_run_writes_what_single_loads_return(spark, tiny, tmp_path):
    from tenderlens.plans import pipeline
    pipeline.run_all(spark, tiny, str(tmp_path / "run"), dt.date(2026, 7, 1))
    stored = tables.Store(spark, str(tmp_path / "run" / "store"))
    columns = ["deal_id", "deal_cost", "start_cost", "customer_name", "provider_stir", "deal_date", "participants_count"]
    loaded = jobs.ingest_deal_feed(spark, tiny)
    columns = [c for c in columns if c in loaded.columns]
    assert len(columns) > 4
    assert sorted(map(str, stored.tender_results.select(*columns).collect())) == sorted(map(str, loaded.select(*columns).collect()))
    wins = {r["provider_stir"]: r["n"] for r in stored.tender_results.where("deal_date >= '2025-07-01' and provider_stir is not null")
            .groupBy("provider_stir").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r["stir"]: r["total_wins"] for r in stored.companies.collect()}
    assert wins and all(kept[stir] == n for stir, n in wins.items() if stir in kept)
    written = pq.read_table(os.path.join(tmp_path, "run", "report", "_manifest")).to_pylist()
    for r in written[:5]:
        assert pq.read_table(os.path.join(tmp_path, "run", "report", r["section"], r["table_name"])).num_rows == r["row_count"]


def test_patterns_run_once_over_the_texts(spark, sf001):
    plan = jobs.predict_deal_region(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "predicted_region" in plan and "regexp_replace" not in plan
