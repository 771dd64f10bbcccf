"""Distances, risk flags and discount levels against brute force."""

import itertools
import math
import random
from collections import defaultdict
from statistics import fmean, pvariance

from pyspark.sql import functions as F

from tenderlens.operators import competition
from tenderlens.operators.bidding import co_bidding_pairs
from tenderlens.plans import jobs
from tenderlens.plans.params import report_subjects
from tenderlens.sources.tables import Store


def test_distances_equal_breadth_first_search(spark, tiny):
    s = Store(spark, tiny)
    on, of = defaultdict(set), defaultdict(set)
    for r in s.deal_bids.collect():
        stir = (r.bidder_stir or "").strip()
        if 1 <= len(stir) <= 9:
            on[r.deal_id].add(stir)
            of[stir].add(r.deal_id)
    focal = report_subjects(s.companies, 1)[0]
    want, level = {focal: 0}, [focal]
    while level:
        steps = want[level[0]] + 1
        level = [c for c in {c for x in level for d in of[x] for c in on[d]} if c not in want]
        want.update(dict.fromkeys(level, steps))
    assert len(want) > 5
    assert {r.stir: r.distance for r in jobs.company_distance(spark, tiny).collect()} == want
    assert competition.company_distance(s.deal_bids, "none").count() == 0


def test_risk_flags(spark, odd):
    s = Store(spark, odd)
    rings = {frozenset((r.stir_a, r.stir_b)) for r in co_bidding_pairs(s.deal_bids, s.tender_results).where(F.col("overlap") >= 0.3).collect()}
    offers = defaultdict(list)
    for r in s.deal_bids.collect():
        if 1 <= len((r.bidder_stir or "").strip()) <= 9:
            offers[r.deal_id].append((r.bidder_stir.strip(), r.offered_cost))
    want = {}
    for d in s.tender_results.collect():
        winner = (d.provider_stir or "").strip()
        rivals = [(b, c) for b, c in offers[d.deal_id] if winner and b != winner]
        flags = {"above_estimate": d.start_cost > 0 and d.deal_cost > d.start_cost, "bidding_ring": any(frozenset((b, winner)) in rings for b, _ in rivals),
                 "lower_offer_lost": any(c is not None and c < d.deal_cost for _, c in rivals), "single_bidder": d.participants_count == 1}
        if any(flags.values()):
            want[d.deal_id] = [f for f, on in flags.items() if on]
    assert {r.deal_id: r.flags for r in jobs.tender_risk_report(spark, odd).collect()} == want
    assert len(rings) > 0 and len({f for flags in want.values() for f in flags}) == 4


def test_levels_equal_trying_every_split():
    rng = random.Random(5)
    for n in [*range(1, 13)] * 6:
        values = [round(rng.choice([5, 5, 9]) + rng.random() * rng.choice([0, 0.1, 3]), 6) for _ in range(n)]
        tried = []
        for parts in range(1, max(1, n // 3) + 1):
            for splits in itertools.combinations(range(1, n), parts - 1):
                edges = [0, *splits, n]
                if parts == 1 or min(b - a for a, b in zip(edges, edges[1:])) >= 3:
                    cost = sum((b - a) * pvariance(values[a:b]) for a, b in zip(edges, edges[1:])) + (parts - 1) * 3 * math.log(n) * pvariance(values)
                    tried.append((round(cost, 9), parts, list(splits)))
        assert competition.split_levels(values) == min(tried)[2]


def test_planted_shift_is_found(spark):
    rows = [("A", f"2024-{m:02}-15", 100, 95 if m < 7 else 80) for m in range(1, 13)] + [(None, "2024-01-01", 100, 90), ("A", None, 100, 1), ("A", "2024-01-01", 0, 1)]
    deals = spark.createDataFrame(rows, "region string, d string, start_cost int, deal_cost int").select(
        "region", F.to_date("d").alias("deal_date"), *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("start_cost", "deal_cost")])
    got = competition.discount_level_shifts(deals)
    assert sorted(map(tuple, got.collect()), key=str) == [("A", 1, "2024-01", "2024-06", 6, 5.0), ("A", 2, "2024-07", "2024-12", 6, 20.0), (None, 1, "2024-01", "2024-01", 1, 10.0)]
    assert fmean([r.avg_discount for r in got.collect()]) > 0 and competition.discount_level_shifts(deals.limit(0)).count() == 0
