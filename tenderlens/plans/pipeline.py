"""The end-to-end run: feeds to a new store, enrichment, then the report.

Order matters: providers from the deal feed are upserted before registry
listings, which decides canonical names and sources. Every stage is written
to a new store folder (never over the one being read), which also cuts the
lineage between stages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import enrich as E
from tenderlens.operators import quality
from tenderlens.operators.merge import seed_rating_categories
from tenderlens.plans import ingest, report
from tenderlens.plans.params import report_subjects
from tenderlens.sources.tables import Store, save_table, table_path, with_declared_columns


def store_enrichment(companies: DataFrame, deals: DataFrame, as_of: dt.date, folder: str, staging: str) -> DataFrame:
    """Write the enriched companies, the deals with filled regions and the number of
    rows each step changed to a new store folder; returns the companies as written."""
    enriched = E.enrich(companies, deals, as_of, staging=staging)
    save_table(enriched.deals, folder, "tender_results", cluster=True)
    save_table(enriched.counts, folder, "enrichment_counts")
    return save_table(enriched.companies, folder, "companies", cluster=True)


def store_conformed(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Check tables against their declared rules and write the valid rows to
    ``folder/valid``, the others with their reasons to ``folder/rejects``; returns the
    broken rules as written. Declared columns that a table lacks get their defaults."""
    tables = {name: with_declared_columns(df, name) for name, df in tables.items()}
    broken = []
    for spec in quality.SPECS:
        if spec.name in tables:
            rows = save_table(quality.checked(tables[spec.name], spec, tables), f"{folder}/checked", spec.name)
            valid, rejects = quality.split_valid(rows)
            save_table(valid, f"{folder}/valid", spec.name)
            save_table(rejects, f"{folder}/rejects", spec.name)
            broken.append(quality.broken_rules(rows, spec))
    return save_table(reduce(DataFrame.unionByName, broken), folder, "broken_rules")


def run_all(spark: SparkSession, source: str, target: str, as_of: dt.date,
            focal: str | None = None, peers: Sequence[str] | None = None,
            loaded_at: dt.datetime | None = None, report_format: str = "parquet") -> DataFrame:
    """Load the deal, listing and detail feeds of ``source`` into a new store
    at ``target``, enrich it, and write the report under ``target/report``.

    Returns one row per written table: stage, table_name and row_count.
    """
    s, final = Store(spark, source), Store(spark, f"{target}/store")
    listed, working = Store(spark, f"{target}/stage_listings"), Store(spark, f"{target}/stage_details")
    fed = Store(spark, f"{target}/stage_deals")
    ingest.store_deal_load(s.deal_pages, s.tender_results, s.companies, s.scrape_logs, fed.folder)
    ingest.store_listing_load(s.listing_pages, fed.companies, fed.scrape_logs, listed.folder, loaded_at)
    ingest.store_detail_load(s.detail_docs, s.company_ratings, s.rating_criteria, listed.companies, listed.scrape_logs,
                             final.folder, working.folder)
    categories = save_table(seed_rating_categories(s.rating_categories), final.folder, "rating_categories")
    companies = store_enrichment(working.companies, fed.tender_results, as_of, final.folder, working.folder)

    subjects = report_subjects(companies)
    if focal is None:
        focal = subjects[0] if subjects else ""
    if peers is None:
        peers = [x for x in subjects if x != focal]
    tables = report.build_report(final.tender_results, companies, final.company_ratings, final.rating_criteria, categories,
                                 focal, peers, as_of)
    man = report.write_report(tables, f"{target}/report", report_format)

    written = [("store", n) for n in ("tender_results", "companies", "company_ratings", "rating_criteria",
                                      "rating_categories", "company_rating_snapshots", "scrape_logs")]
    parts = [spark.read.parquet(table_path(final.folder, n)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(st).alias("stage"), F.lit(n).alias("table_name"), "row_count")
             for st, n in written]
    parts.append(man.select(F.lit("report").alias("stage"),
                            F.concat_ws(".", "section", "table_name").alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)
