"""Searches, ratings at bid time, comparable contracts and the market cube against brute force."""

import datetime as dt
import math
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from tenderlens.operators import comparables, cube, registry, search
from tenderlens.plans import jobs
from tenderlens.sources.tables import Store
from tests.conftest import assert_same_rows, duck_for


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {f"  {w} "[k:k + 3] for w in words for k in range(len(w) + 1)}


def best_companies(searches, companies, limit=10):
    names = [(stir, n, grams(n)) for stir, canonical, aliases in companies for n in {canonical, *(aliases or [])} if n]
    for search_id, text in searches:
        wanted, found = grams(text), {}
        for stir, name, held in names:
            if wanted and held and (s := len(wanted & held) / len(wanted | held)) >= 0.3:
                found[stir] = min(found.get(stir, (0, "")), (-s, name))
        ranked = sorted((s, stir, name) for stir, (s, name) in found.items())[:limit]
        yield from ((search_id, k, stir, name, -s) for k, (s, stir, name) in enumerate(ranked, 1))


def test_similar_companies_equal_comparing_all(spark, tiny, odd):
    for folder in (tiny, odd):
        s = Store(spark, folder)
        texts = [tuple(r) for r in s.saved_searches.where("target = 'company'").select("search_id", "search_text").collect()]
        companies = [tuple(r) for r in s.companies.select("stir", "canonical_name", "raw_names").collect()]
        assert_same_rows(jobs.similar_company_search(spark, folder).collect(), list(best_companies(texts, companies)))


def test_similar_names_at_the_threshold(spark):
    companies = [("1", "abcdefgh", None), ("2", "", ["ab", "ABC d"]), ("3", "zz", ["zz"]), ("4", None, [None, "d abc"])]
    texts = [(1, "abc"), (2, "abcd efgh"), (3, None), (4, " -- "), (5, "zz"), (6, "D, aBC")]
    searches = spark.createDataFrame([(*t, "company") for t in texts] + [(9, "abc", "deal")], "search_id long, search_text string, target string")
    frame = spark.createDataFrame(companies, "stir string, canonical_name string, raw_names array<string>")
    want = list(best_companies(texts, companies, 2))
    assert len(want) > 5
    assert_same_rows(search.similar_company_search(searches, frame, limit=2).collect(), want)


def test_searches_with_enough_close_names_equal_comparing_all(spark, monkeypatch):
    rng, compared = random.Random(6), []
    name = lambda: " ".join("".join(rng.choices("abco", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 3)))
    companies = [(str(i), name(), [name()]) for i in range(150)]
    texts = [(i, name()) for i in range(40)]
    searches = spark.createDataFrame([(*t, "company") for t in texts], "search_id long, search_text string, target string")
    frame = spark.createDataFrame(companies, "stir string, canonical_name string, raw_names array<string>")
    alike = search.alike_names
    monkeypatch.setattr(search, "alike_names", lambda texts, *rest: compared.append(texts.count()) or alike(texts, *rest))
    assert_same_rows(search.similar_company_search(searches, frame, limit=3).collect(), list(best_companies(texts, companies, 3)))
    assert compared[0] > compared[-1]  # few texts need all names that are a little alike


@pytest.mark.parametrize("name", ["deal_text_search", "bidder_rating_at_bid", "comparable_contracts"])
def test_equals_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    con = duck_for(odd)
    assert_same_rows(got.collect(), con.execute(f"select {', '.join(got.columns)} from ({jobs.reference_sql()[name]})").fetchall(), tol=2e-6)


def best_deals(searches, deals, limit):
    held = [(i, re.findall(r"[^\W_]+", text.lower())) for i, text in deals]
    mean = sum(len(w) for _, w in held) / len(held)
    for search_id, text in searches:
        scores = defaultdict(float)
        for word in set(text.split()):
            n = sum(word in w for _, w in held)
            for i, w in held:
                if f := w.count(word):
                    scores[i] += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
        ranked = sorted((-round(s, 6), i) for i, s in scores.items())[:limit]
        yield from ((search_id, k, i, -s) for k, (s, i) in enumerate(ranked, 1))


def test_deal_search_equals_scoring_all(spark):
    rng = random.Random(4)
    some = lambda most: " ".join(rng.choices("abcdefghijkl", [2 ** -k for k in range(12)], k=rng.randint(1, most)))
    deals = [(i, some(9)) for i in range(400)]
    texts = [(i, some(5)) for i in range(80)]
    searches = spark.createDataFrame([(*t, "deal") for t in texts], "search_id long, search_text string, target string")
    frame = spark.createDataFrame(deals, "deal_id long, deal_description string")
    for limit in (1, 3, 10):
        assert_same_rows(search.deal_text_search(searches, frame, limit=limit).collect(), list(best_deals(texts, deals, limit)), tol=2e-6)


def test_common_words_bring_no_deals_into_a_search(spark):
    deals = spark.range(2000).selectExpr("id as deal_id", "concat(if(id % 100 = 0, 'school ', ''), 'repair of ', id) as deal_description")
    wanted = spark.createDataFrame([("repair of school",), ("repair",)], "search_text string")
    scored = search.deals_in_reach(wanted, deals, 1.2, 0.75, 10).collect()
    assert sum(len(r.deal_ids) for r in scored) <= 40


def test_peers_at_the_limits(spark):
    day, rows = dt.date(1970, 1, 20), []
    for k, (shift, cost) in enumerate([(0, "100.00"), (90, "120.00"), (-90, "80.00"), (91, "100.00"), (1, "120.01"), (0, "79.99"), (0, "100.00"), (-33, "100")]):
        rows.append((k, day + dt.timedelta(shift), Decimal(cost), Decimal("50")))
    rows += [(20, None, Decimal(100), Decimal(1)), (21, day, Decimal(0), Decimal(1)), (22, dt.date(2026, 1, 1), Decimal(5), Decimal(4))]
    deals = spark.createDataFrame(rows, "deal_id long, deal_date date, start_cost decimal(18,2), deal_cost decimal(18,2)")
    got = {r.deal_id: r for r in comparables.comparable_contracts(deals).collect()}
    assert set(got) == {*range(8), 22}
    assert (got[0].peers, got[0].peer_start_cost, got[0].peer_deal_cost) == (4, 400, 200)
    assert (got[22].peers, got[22].peer_start_cost, got[22].peer_discount) == (0, 0, None)
    assert comparables.comparable_contracts(deals.limit(0)).count() == 0


def test_rating_in_force(spark):
    at = lambda d, h=0: dt.datetime(2025, 1, 1, h) + dt.timedelta(days=d)
    decisions = [(1, " 7 ", "A", Decimal(5), at(10)), (3, "7", None, None, at(100)), (2, "7", "B", Decimal(4), at(100)), (4, "7", "C", Decimal(3), at(40)), (5, None, "D", None, at(0))]
    bids = [(1, "7", at(9)), (1, "7", at(10)), (1, "7 ", at(10)), (1, "7", at(39, 23)), (2, "7", at(99)), (2, "7", at(100)), (2, "7", at(400)), (3, "7", None),
            (3, "8", at(50)), (3, "", at(50)), (3, None, at(50)), (3, "1234567890", at(50))]
    got = registry.bidder_rating_at_bid(spark.createDataFrame(bids, "deal_id long, bidder_stir string, submitted_at timestamp"), spark.createDataFrame(
        decisions, "decision_id long, stir string, rating_letter string, rating_score decimal(6,2), decided_at timestamp"))
    assert sorted(((r.deal_id, r.bidder_stir, r.submitted_at, r.rating_letter, r.decided_at) for r in got.collect()), key=str) == sorted([
        (1, "7", at(9), None, None), (1, "7", at(10), "A", at(10)), (1, "7", at(39, 23), "A", at(10)), (2, "7", at(99), "C", at(40)),
        (2, "7", at(100), None, at(100)), (2, "7", at(400), None, at(100)), (3, "7", None, None, None), (3, "8", at(50), None, None)], key=str)
