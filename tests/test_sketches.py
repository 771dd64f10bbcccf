"""Approximate market sizing within the stated error bounds."""

from __future__ import annotations

from tenderlens.plans import jobs


def test_distinct_customers_within_five_percent(spark, duck, sf001):
    exact = dict(duck.execute("SELECT region, count(DISTINCT customer_name) FROM tender_results "
                              "GROUP BY region").fetchall())
    for r in jobs.approx_distinct_customers(spark, sf001).collect():
        e = exact[r["region"]]
        assert abs(r["approx_customers"] - e) <= 0.05 * e


def test_cost_quantiles_within_rank_error(spark, duck, sf001):
    costs = {}
    for m, c in duck.execute("SELECT strftime(deal_date, '%Y-%m'), CAST(deal_cost AS DOUBLE) "
                             "FROM tender_results WHERE deal_date IS NOT NULL").fetchall():
        costs.setdefault(m, []).append(c)
    for r in jobs.approx_cost_quantiles(spark, sf001).collect():
        xs = costs[r["month"]]
        n = len(xs)
        assert r["tenders"] == n
        for q, v in ((0.5, r["median_cost"]), (0.9, r["p90_cost"])):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_top_customers_bounds(spark, duck, sf001):
    n = duck.execute("SELECT count(*) FROM tender_results").fetchall()[0][0]
    exact = dict(duck.execute("SELECT customer_name, count(*) FROM tender_results GROUP BY 1").fetchall())
    got = {r["customer_name"]: r["approx_tenders"] for r in jobs.approx_top_customers(spark, sf001).collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
    for c, k in got.items():
        assert exact[c] >= 0.009 * n
        assert abs(k - exact[c]) <= 0.001 * n
