"""Report writing, highlight flags, models (held-out accuracy), forecasts and
anomaly flags against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tenderlens.operators import trends
from tenderlens.plans import jobs, report
from tenderlens.plans.params import AS_OF, report_subjects
from tenderlens.sources import tables
from tenderlens.sources.tables import Store
from tests.conftest import data_dir


def test_write_report_files_and_manifest(spark):
    s = Store(spark, data_dir("sf0.001"))
    focal, *peers = report_subjects(s.companies)
    built = report.build_report(s.tender_results, s.companies, s.company_ratings, s.rating_criteria,
                                s.rating_categories, focal, peers, AS_OF)
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    man = {(r["section"], r["table_name"]): (r["position"], r["row_count"])
           for r in report.write_report(built, out, "csv").collect()}
    assert [k[0] for k in man] == ["market"] * 5 + ["leaders"] + ["profile"] * 4 + ["competitors"] * 3 \
        + ["recommendations"] * 4
    assert man[("leaders", "top_companies")] == (1, 15)
    assert man[("recommendations", "indicator_gaps")][1] <= 10
    for (section, name), (_, n) in man.items():
        back = spark.read.option("header", True).csv(os.path.join(out, section, name))
        assert back.count() == n
    assert os.path.isdir(os.path.join(out, "_manifest"))


def test_flags(spark):
    df = spark.createDataFrame([("300000001", "BB", "Toshkent shahri", Decimal("1.5"), Decimal("2.0")),
                                ("300000002", "zz", None, Decimal("-6.0"), Decimal("0.5"))],
                               "stir string, rating_letter string, region string, diff decimal(7,1), "
                               "potential decimal(7,2)")
    got = [r.asDict() for r in report.flag_report_rows(df, "300000001").orderBy("stir").collect()]
    assert (got[0]["letter_ordinal"], got[0]["is_focal"], got[0]["in_capital"], got[0]["ahead"],
            got[0]["behind"], got[0]["high_potential"]) == (5, True, True, True, False, True)
    assert (got[1]["letter_ordinal"], got[1]["is_focal"], got[1]["in_capital"], got[1]["ahead"],
            got[1]["behind"], got[1]["high_potential"]) == (None, False, False, False, True, False)


def test_forecast_recovers_a_linear_trend(spark):
    rows = []
    for k in range(24):
        month = dt.date(2024 + (k // 12), k % 12 + 1, 10)
        for i in range(3 + k):  # 3, 4, 5, ... deals a month, 1000 each
            rows.append(dict(deal_id=k * 1000 + i, deal_cost=Decimal("1000"), start_cost=Decimal("1000"),
                             deal_date=month, region="Samarqand", customer_name="c", provider_name="p",
                             deal_description="d", raw_data="{}", scraped_at=dt.datetime(2026, 1, 1)))
    names = [f.name for f in tables.TENDER_RESULTS.fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], tables.TENDER_RESULTS)
    got = trends.forecast_monthly_volume(df, horizon=2).collect()
    assert [(r["region"], r["month"]) for r in got] == [("Самарқанд", "2026-01"), ("Самарқанд", "2026-02")]
    assert abs(got[0]["tenders_forecast"] - 27) < 1e-6 and abs(got[1]["tenders_forecast"] - 28) < 1e-6
    assert abs(got[0]["volume_forecast"] - 27000) < 1e-3


def test_anomalies_match_numpy_median_and_mad(spark):
    folder = data_dir("sf0.01")
    got = {r["deal_id"]: r["reason"] for r in jobs.deal_cost_anomalies(spark, folder).collect()}
    d = Store(spark, folder).tender_results
    base = d.select("deal_id", trends.work_kind().alias("w"), trends._region_label().alias("r"),
                    trends.bidder_band().alias("b"), F.col("deal_cost").cast("double").alias("c"),
                    F.col("start_cost").cast("double").alias("s")).collect()
    groups = {}
    for r in base:
        groups.setdefault((r["w"], r["r"], r["b"]), []).append(r)
    want = {}
    for rows in groups.values():
        for key, val in (("cost", lambda r: np.log10(r["c"]) if r["c"] > 0 else None),
                         ("discount", lambda r: (r["s"] - r["c"]) / r["s"] * 100 if r["s"] > 0 else None)):
            xs = np.array([v for v in map(val, rows) if v is not None])
            if len(xs) == 0:
                continue
            middle = (len(xs) - 1) // 2  # the lower median, also of small groups
            med = np.sort(xs)[middle]
            mad = np.sort(np.abs(xs - med))[middle]
            if mad <= 0:
                continue
            for r in rows:
                v = val(r)
                if v is not None and abs(0.6745 * (v - med) / mad) > 3.5 * 1.05:
                    want.setdefault(r["deal_id"], set()).add(key)
    # Every clear outlier (5% margin over the threshold) is flagged; the
    # approximate medians may add borderline ones.
    for deal_id, kinds in want.items():
        assert deal_id in got
        assert kinds <= set(got[deal_id].split("+"))
    assert len(got) <= 1.5 * max(len(want), 1) + 20


def test_write_report_as_json(spark):
    s = Store(spark, data_dir("sf0.001"))
    focal, *_ = report_subjects(s.companies)
    built = report.build_report(s.tender_results, s.companies, s.company_ratings, s.rating_criteria,
                                s.rating_categories, focal, [], AS_OF)
    out = os.path.join(tempfile.mkdtemp(prefix="report-json-"), "r")
    man = report.write_report(built, out, "json").collect()
    assert {r["section"] for r in man} == {"market", "leaders", "profile", "competitors", "recommendations"}
    assert not any(r["table_name"] in ("peer_comparison", "peer_ratings_pivot") for r in man)
    card = spark.read.json(os.path.join(out, "profile", "company_card")).collect()
    assert [r["stir"] for r in card] == [focal]
