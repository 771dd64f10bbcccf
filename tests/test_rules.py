"""Hand-derived expectations for individual rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tenderlens.operators import market, rankings
from tenderlens.sources import tables

T0 = dt.datetime(2025, 3, 1)


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _company(stir, name="", **kw):
    base = dict(stir=stir, canonical_name=name, raw_names=[], total_wins=0,
                total_contract_value=Decimal("0.00"), active_regions=[], company_type="unknown",
                first_seen_at=T0, updated_at=T0)
    base.update(kw)
    return base


def test_discount_means_and_whole_volume(spark):
    deals = _frame(spark, tables.TENDER_RESULTS, [
        dict(deal_id=1, start_cost=Decimal("100"), deal_cost=Decimal("90"), provider_stir="1",
             region="Toshkent", customer_name="c", provider_name="p", deal_description="d", raw_data="{}",
             scraped_at=T0, deal_date=dt.date(2025, 1, 1)),
        dict(deal_id=2, start_cost=Decimal("0"), deal_cost=Decimal("50"), provider_stir="1",
             region="Toshkent", customer_name="c", provider_name="p", deal_description="d", raw_data="{}",
             scraped_at=T0, deal_date=dt.date(2025, 1, 1))])
    assert market.market_summary(deals).collect()[0]["avg_discount"] == Decimal("10.00")
    comps = _frame(spark, tables.COMPANIES, [_company("1", "P")])
    assert rankings.region_competitors(deals, comps).collect()[0]["avg_discount"] == Decimal("5.00")
    small = _frame(spark, tables.TENDER_RESULTS, [
        dict(deal_id=i, start_cost=Decimal("1"), deal_cost=Decimal(v), customer_name="c", provider_name="p",
             deal_description="d", raw_data="{}", scraped_at=T0) for i, v in enumerate(["1.25", "1.25"])])
    assert market.market_summary(small).collect()[0]["total_volume"] == 3
    none = market.market_summary(small.limit(0)).collect()[0]
    assert (none["total_tenders"], none["total_volume"], none["avg_deal_size"], none["avg_discount"]) == \
        (0, 0, None, None)
