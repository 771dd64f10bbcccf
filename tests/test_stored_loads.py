"""What the loads write: tables, quarantine, run log, and defaults of absent columns."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tenderlens.plans import pipeline
from tenderlens.plans.params import AS_OF
from tenderlens.sources import tables
from tenderlens.sources.tables import Store


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="load-"), "store")


def test_second_enrichment_changes_nothing(spark, tiny, folder):
    s = Store(spark, tiny)
    first = pipeline.store_enrichment(s.companies, s.tender_results, AS_OF, folder, f"{folder}/staging")
    changed = {r["name"]: r["rows_changed"] for r in Store(spark, folder).enrichment_counts.collect()}
    assert changed["tender_stats"] > 0 and changed["deal_regions_canonical"] > 0
    again = f"{folder}-again"
    pipeline.store_enrichment(first, Store(spark, folder).tender_results, AS_OF, again, f"{again}/staging")
    assert {r["rows_changed"] for r in Store(spark, again).enrichment_counts.collect()} == {0}


def test_valid_rows_and_rejects_split_a_table_with_absent_columns(spark, folder):
    companies = spark.createDataFrame([("300000001", "A"), ("30000000123", "B"), (None, "C")], "stir string, canonical_name string")
    broken = pipeline.store_conformed({"companies": companies}, folder).collect()
    assert {(r["row_key"], r["rule"]) for r in broken} == {("30000000123", "length"), ("", "not_null")}
    valid, = Store(spark, f"{folder}/valid").companies.collect()
    assert (valid["stir"], valid["company_type"], valid["total_wins"], valid["active_regions"]) == ("300000001", "unknown", 0, [])
    rejects = {r["canonical_name"]: r["reasons"] for r in Store(spark, f"{folder}/rejects").companies.collect()}
    assert rejects == {"B": ["length:stir"], "C": ["not_null:stir"]}
