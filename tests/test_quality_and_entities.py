"""Table validation and provider resolution against hand-built and brute-force
expectations."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from tenderlens.operators import quality
from tenderlens.plans import jobs
from tenderlens.sources import tables
from tests import feed_model
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1)


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_conform_lists_every_broken_rule(spark):
    companies = _frame(spark, tables.COMPANIES, [
        dict(stir="300000001", canonical_name="A", raw_names=[], total_wins=0, active_regions=[]),
        dict(stir="3000000012", canonical_name=None, raw_names=[], total_wins=0, active_regions=[],
             rating_letter="TOOLONG")])
    deals = _frame(spark, tables.TENDER_RESULTS, [
        dict(deal_id=1, provider_stir="300000001", customer_name="c", provider_name="p"),
        dict(deal_id=2, provider_stir="399999999", customer_name="x" * 501, provider_name="p"),
        dict(deal_id=None, provider_stir=None, customer_name="c", provider_name="p")])
    cats = _frame(spark, tables.RATING_CATEGORIES, [dict(category_code="c1", name_uz="n", display_order=1)])
    crit = _frame(spark, tables.RATING_CRITERIA, [
        dict(criterion_code="k1", category_code="c1", name_uz="n"),
        dict(criterion_code="k2", category_code="zz", name_uz="n")])
    ratings = _frame(spark, tables.COMPANY_RATINGS, [
        dict(company_stir="300000001", criterion_code="k1", rating_date=dt.date(2025, 1, 2), scraped_at=T0),
        dict(company_stir="300000009", criterion_code="k9", rating_date=dt.date(2025, 1, 2), scraped_at=T0)])
    got = {tuple(r) for r in quality.conform_tables(dict(
        tender_results=deals, companies=companies, rating_categories=cats, rating_criteria=crit,
        company_ratings=ratings)).collect()}
    assert got == {
        ("companies", "3000000012", "not_null", "canonical_name"),
        ("companies", "3000000012", "length", "stir"),
        ("companies", "3000000012", "length", "rating_letter"),
        ("tender_results", "2", "length", "customer_name"),
        ("tender_results", "2", "foreign_key", "provider_stir"),
        ("tender_results", "", "not_null", "deal_id"),
        ("rating_criteria", "k2", "foreign_key", "category_code"),
        ("company_ratings", "300000009|k9|2025-01-02", "foreign_key", "company_stir"),
        ("company_ratings", "300000009|k9|2025-01-02", "foreign_key", "criterion_code"),
    }
    spec = next(s for s in quality.SPECS if s.name == "companies")
    valid, rejects = quality.split_valid(quality.checked(companies, spec, {"companies": companies}))
    assert [r["stir"] for r in valid.collect()] == ["300000001"]
    assert [r["stir"] for r in rejects.collect()] == ["3000000012"]


def test_resolve_missing_providers_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    comps = pq.read_table(os.path.join(folder, "companies.parquet")).to_pylist()
    deals = pq.read_table(os.path.join(folder, "tender_results.parquet")).to_pylist()
    want = {}
    for d in deals:
        name = d["provider_name"]
        if d["provider_stir"] is not None or name is None or not name.strip():
            continue
        canon = feed_model.canonical(name)
        cands = {c["stir"] for c in comps
                 if (c["canonical_name"] and c["canonical_name"] == canon) or name in (c["raw_names"] or [])}
        want[d["deal_id"]] = (name, len(cands), next(iter(cands)) if len(cands) == 1 else None)
    got = {r["deal_id"]: (r["provider_name"], r["candidates"], r["resolved_stir"])
           for r in jobs.resolve_missing_providers(spark, folder).collect()}
    assert got == want
