"""Feed loads against the record-at-a-time model, on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tenderlens.plans import jobs
from tenderlens.sources.tables import Store
from tests import feed_model
from tests.conftest import assert_same_rows, data_dir


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


FOLDERS = ["sf0.001", "odd"]
DEAL_COLS = ["deal_id", "start_cost", "deal_cost", "discount_pct", "customer_name", "provider_stir",
             "provider_name", "deal_date", "deal_description", "participants_count", "region", "scraped_at"]


def _folder(name: str) -> str:
    return data_dir(name) if name != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _expected(folder: str):
    pages = _rows(folder, "deal_pages")
    stored = {}
    for r in _rows(folder, "tender_results"):
        stored[r["deal_id"]] = {
            **{k: r[k] for k in DEAL_COLS if k != "discount_pct"},
            "discount_pct": (round((r["start_cost"] - r["deal_cost"]) / r["start_cost"] * 100, 2)
                             if r["start_cost"] > 0 else 0)}
    return pages, feed_model.load(pages, stored)


@pytest.mark.parametrize("name", FOLDERS)
def test_deal_load_matches_model(spark, name):
    folder = _folder(name)
    _, (deals, _, _) = _expected(folder)
    got = jobs.ingest_deal_feed(spark, folder).collect()
    want = [tuple(d[c] for c in DEAL_COLS) for d in deals.values()]
    assert_same_rows(got, want, tol=0.0051)


@pytest.mark.parametrize("name", FOLDERS)
def test_rejects_and_run_stats_match_model(spark, name):
    folder = _folder(name)
    _, (_, rejects, stats) = _expected(folder)
    got = jobs.deal_feed_rejects(spark, folder).select("run_id", "page", "position", "deal_id").collect()
    assert_same_rows(got, rejects)
    got_stats = {r["run_id"]: r.asDict() for r in jobs.ingest_run_stats(spark, folder).collect()}
    assert set(got_stats) == set(stats)
    for run, s in stats.items():
        g = got_stats[run]
        for k in ("pages", "found", "no_id", "skipped", "failed", "inserted", "updated", "last_page"):
            assert g[k] == s[k], (run, k, g[k], s[k])
        assert g["found"] == g["no_id"] + g["skipped"] + g["failed"] + g["inserted"] + g["updated"]


LOAD_FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _plain(v):
    """JSON value with every number as a float, to compare parsed documents."""
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


@pytest.mark.parametrize("name", LOAD_FOLDERS)
def test_listing_load_matches_model(spark, name):
    folder = _folder(name)
    comps = {r["stir"]: r for r in _rows(folder, "companies")}
    want = feed_model.listing_load(_rows(folder, "listing_pages"), comps)
    got = jobs.ingest_listing_feed(spark, folder).collect()
    cols = ["canonical_name", "raw_names", "region", "rating_letter", "rating_score", "source"]
    assert_same_rows(got, [(k, *[v[c] for c in cols]) for k, v in want.items()])


@pytest.mark.parametrize("name", LOAD_FOLDERS)
def test_detail_load_matches_model(spark, name):
    folder = _folder(name)
    stored = {(r["company_stir"], r["criterion_code"], r["rating_date"]):
              (r["raw_value"], r["earned_points"], r["max_points"]) for r in _rows(folder, "company_ratings")}
    crit = {r["criterion_code"]: (r["category_code"], r["name_uz"], r["name_ru"], r["source_agency"],
                                  r["max_points"], r["display_order"]) for r in _rows(folder, "rating_criteria")}
    comps = {r["stir"]: {"employee_count": r["employee_count"], "specialist_count": r["specialist_count"]}
             for r in _rows(folder, "companies")}
    ratings, criteria, heads = feed_model.detail_load(_rows(folder, "detail_docs"), stored, crit, comps)
    assert_same_rows(jobs.ingest_detail_feed(spark, folder).collect(),
                     [(*k, *v) for k, v in ratings.items()])
    assert_same_rows(jobs.build_rating_criteria(spark, folder).collect(),
                     [(k, *v) for k, v in criteria.items()])
    assert_same_rows(jobs.update_headcount(spark, folder).collect(),
                     [(k, v["employee_count"], v["specialist_count"]) for k, v in heads.items()])


@pytest.mark.parametrize("name", LOAD_FOLDERS)
def test_snapshots_feed_profile_and_redeliveries_match_model(spark, name):
    folder = _folder(name)
    docs = _rows(folder, "detail_docs")
    snaps = {}
    for d in sorted(docs, key=lambda r: (r["fetched_at"], r["run_id"])):
        body = feed_model._json(d["body"])
        if isinstance(body, dict) and body.get("success") is True and isinstance(body.get("data"), dict) \
                and body["data"]:
            snaps[(d["stir"], d["fetched_at"].date())] = (body["data"].get("ballar"), body["data"], d["fetched_at"])
    got = {(r["company_stir"], r["rating_date"]): r for r in jobs.rating_snapshots(spark, folder).collect()}
    assert set(got) == set(snaps)
    for k, (ballar, data, at) in snaps.items():
        if ballar is None:
            assert got[k]["categories_json"] is None
        else:
            assert _plain(json.loads(got[k]["categories_json"])) == _plain(ballar)
        assert _plain(json.loads(got[k]["indicators_json"])) == _plain(data)
        assert got[k]["scraped_at"] == at
    pages = _rows(folder, "deal_pages")
    recs = list(feed_model.records(pages))
    runs = {}
    for p in pages:
        r = runs.setdefault(p["run_id"], dict(pages=set(), records=0, fields=set(), first=None))
        r["pages"].add(p["page"])
    for p, pos, rec in recs:
        r = runs[p["run_id"]]
        r["records"] += 1
        r["fields"].update(rec)
        if r["records"] == 1:  # the first record declares the size, or none does
            size = rec.get("total_count")
            r["first"] = 0 if size is None or feed_model._num(size) == "bad" else int(feed_model._num(size))
    want = [(run, r["first"] or 0, -(-(r["first"] or 0) // 20), len(r["pages"]), r["records"],
             tuple(sorted(r["fields"]))) for run, r in runs.items()]
    assert_same_rows(jobs.discover_feeds(spark, folder).collect(), want)
    by_deal = {}
    for p, pos, rec in recs:
        did = feed_model.deal_id_of(rec)
        if did is not None:
            by_deal.setdefault(did, []).append((p, rec))
    want = []
    for did, items in by_deal.items():
        if len(items) < 2:
            continue
        costs = {feed_model._num(rec["deal_cost"]) for _, rec in items if rec.get("deal_cost") is not None}
        costs.discard("bad")
        inns = {feed_model._text(rec["provider_inn"]).strip() for _, rec in items
                if rec.get("provider_inn") is not None} - {""}
        times = [p["fetched_at"] for p, _ in items]
        want.append((did, len(items), len({p["run_id"] for p, _ in items}), min(times), max(times),
                     len(costs) > 1, len(inns) > 1))
    assert_same_rows(jobs.deal_redelivery_audit(spark, folder).collect(), want)


@pytest.mark.parametrize("name", LOAD_FOLDERS)
def test_companies_after_deal_load_match_model(spark, name):
    folder = _folder(name)
    comps = {r["stir"]: r for r in _rows(folder, "companies")}
    want = feed_model.companies_from_deals(_rows(folder, "deal_pages"), comps)
    got = jobs.deal_feed_companies(spark, folder).collect()
    assert_same_rows(got, [(k, v["canonical_name"], v["raw_names"], v["region"], v["source"])
                           for k, v in want.items()])
