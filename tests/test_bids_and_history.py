"""Bids, letter periods, company documents and the written comparison on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tenderlens.operators import bidding
from tenderlens.plans import jobs, report
from tenderlens.plans.params import AS_OF, report_subjects
from tenderlens.sources.tables import Store


def test_pairs_match_counting_all_pairs(spark):
    rng = random.Random(4)
    companies = [f"{n:09d}" for n in range(60)]
    rows = {(deal, c) for deal in range(80) for c in rng.sample(companies, rng.choice([1, 2, 3, 6]))}
    rows |= {(900, c) for c in companies} | {(901, c) for c in companies[:50]}  # deals that nearly all bid on
    winner = {deal: rng.choice(companies) for deal in range(0, 80, 2)}
    bids = spark.createDataFrame([(d, f" {c} ") for d, c in rows] * 2 + [(1, None), (1, "123456789012"), (1, " ")],
                                 "deal_id long, bidder_stir string")
    deals = spark.createDataFrame(list(winner.items()), "deal_id long, provider_stir string")
    by_company = defaultdict(set)
    for deal, company in rows:
        by_company[company].add(deal)
    for least in (1, 3):
        want = {}
        for a, b in itertools.combinations(companies, 2):
            both = by_company[a] & by_company[b]
            if len(both) >= least:
                want[a, b] = (len(both), len(by_company[a]), len(by_company[b]), sum(winner.get(d) == a for d in both),
                              sum(winner.get(d) == b for d in both))
        got = {(r[0], r[1]): tuple(r)[2:7] for r in bidding.co_bidding_pairs(bids, deals, least).collect()}
        assert got == want


def _listing(*companies: dict) -> str:
    return json.dumps({"data": {"total": 1, "data": list(companies)}})


def test_profiles_hold_what_the_single_queries_return(spark, sf001):
    docs = {r["stir"]: r for r in jobs.company_profiles(spark, sf001).collect()}
    assert len(docs) == Store(spark, sf001).companies.count()
    contracts, buyers, months = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in sorted(jobs.company_top_contracts(spark, sf001).collect(), key=lambda r: r["position"]):
        contracts[r["provider_stir"]].append(tuple(r)[2:])
    for r in sorted(jobs.company_top_customers(spark, sf001).collect(), key=lambda r: (-r["tenders"], r["customer_name"])):
        buyers[r["provider_stir"]].append(tuple(r)[1:])
    for r in sorted(jobs.company_monthly_activity(spark, sf001).collect(), key=lambda r: r["month"]):
        months[r["provider_stir"]].append(tuple(r)[1:])
    points, indicators = defaultdict(list), defaultdict(set)
    for r in jobs.rating_breakdown(spark, sf001).collect():
        points[r["company_stir"]].append((r["display_order"], r["category_code"], (r["category_name"], *tuple(r)[4:])))
    for r in jobs.rating_indicators(spark, sf001).collect():
        indicators[r["company_stir"]].add((r["criterion_code"], r["rating_date"], *tuple(r)[4:]))
    for stir, doc in docs.items():
        assert [tuple(x) for x in doc["top_contracts"]] == contracts[stir]
        assert [tuple(x) for x in doc["top_customers"]] == buyers[stir]
        assert [tuple(x) for x in doc["monthly_activity"]] == months[stir]
        assert [tuple(x) for x in doc["rating_breakdown"]] == [p[2] for p in sorted(points[stir])]
        assert {tuple(x) for x in doc["indicators"]} == indicators[stir]


def test_comparison_is_written_with_one_column_per_name(spark, tiny):
    s = Store(spark, tiny)
    stirs = report_subjects(s.companies)
    rated = [r[0] for r in s.company_ratings.select("company_stir").distinct().orderBy("company_stir").limit(2).collect()]
    names = dict(zip(rated, ["Bino", "BINO"]))  # two names that differ only in case
    companies = s.companies
    for stir, name in names.items():
        companies = companies.withColumn("canonical_name", F.when(F.col("stir") == stir, name).otherwise(F.col("canonical_name")))
    tables = s.tender_results, companies, s.company_ratings, s.rating_criteria, s.rating_categories
    for fmt in ("parquet", "csv"):
        out = os.path.join(tempfile.mkdtemp(prefix="comparison-"), "r")
        got = [tuple(r) for r in report.comparison_report(*tables, rated + stirs, AS_OF, out, fmt).orderBy("position").collect()]
        assert [r[:2] for r in got] == [(1, "summary"), (2, "rating_comparison"), (3, "common_customers"), (4, "monthly_comparison")]
        assert got[1][3][:1] == ["category_name"] and got[1][3][1:] == sorted(got[1][3][1:]) and {"Bino", "BINO"} <= set(got[1][3])
        assert os.path.isdir(f"{out}/rating_comparison")
    nobody = report.comparison_report(*tables, ["x", "y"], AS_OF, f"{out}-none").orderBy("position").collect()
    assert [r["row_count"] for r in nobody] == [0, 0, 0, 0] and nobody[1]["column_names"] == ["category_name"]
    with pytest.raises(ValueError):
        report.comparison_report(*tables, ["x"], AS_OF, f"{out}-one")
