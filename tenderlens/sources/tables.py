"""Stored tables: declared schemas, loading and writing in a folder of Parquet files.

A store is a folder holding one ``<table>.parquet`` dataset per table. Reads go
through ``spark.read.parquet`` so that filters and column selections reach the
scan (predicate pushdown and column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENDER_RESULTS = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("start_cost", T.DecimalType(18, 2)),
    T.StructField("deal_cost", T.DecimalType(18, 2)),
    T.StructField("customer_name", T.StringType()),
    T.StructField("provider_stir", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("deal_date", T.DateType()),
    T.StructField("deal_description", T.StringType()),
    T.StructField("participants_count", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

COMPANIES = T.StructType([
    T.StructField("stir", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("raw_names", T.ArrayType(T.StringType())),
    T.StructField("region", T.StringType()),
    T.StructField("rating_letter", T.StringType()),
    T.StructField("rating_score", T.DecimalType(6, 2)),
    T.StructField("employee_count", T.IntegerType()),
    T.StructField("specialist_count", T.IntegerType()),
    T.StructField("total_wins", T.IntegerType()),
    T.StructField("total_contract_value", T.DecimalType(18, 2)),
    T.StructField("avg_discount_pct", T.DecimalType(5, 2)),
    T.StructField("first_tender_date", T.DateType()),
    T.StructField("last_tender_date", T.DateType()),
    T.StructField("active_regions", T.ArrayType(T.StringType())),
    T.StructField("company_type", T.StringType()),
    T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("rating_fetched_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

COMPANY_RATINGS = T.StructType([
    T.StructField("company_stir", T.StringType()),
    T.StructField("criterion_code", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("earned_points", T.DecimalType(6, 2)),
    T.StructField("max_points", T.DecimalType(6, 2)),
    T.StructField("rating_date", T.DateType()),
    T.StructField("scraped_at", T.TimestampType()),
])

RATING_CRITERIA = T.StructType([
    T.StructField("criterion_code", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("name_uz", T.StringType()),
    T.StructField("name_ru", T.StringType()),
    T.StructField("source_agency", T.StringType()),
    T.StructField("max_points", T.DecimalType(6, 2)),
    T.StructField("display_order", T.IntegerType()),
])

RATING_CATEGORIES = T.StructType([
    T.StructField("category_code", T.StringType()),
    T.StructField("name_uz", T.StringType()),
    T.StructField("name_ru", T.StringType()),
    T.StructField("display_order", T.IntegerType()),
])

RATING_SNAPSHOTS = T.StructType([
    T.StructField("company_stir", T.StringType()),
    T.StructField("rating_date", T.DateType()),
    T.StructField("categories_json", T.StringType()),
    T.StructField("indicators_json", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

SCRAPE_LOGS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_found", T.IntegerType()),
    T.StructField("records_inserted", T.IntegerType()),
    T.StructField("records_updated", T.IntegerType()),
    T.StructField("records_skipped", T.IntegerType()),
    T.StructField("records_failed", T.IntegerType()),
    T.StructField("last_page_scraped", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])

DEAL_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DETAIL_DOCS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stir", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DEAL_BIDS = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("bidder_stir", T.StringType()),
    T.StructField("offered_cost", T.DecimalType(18, 2)),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "tender_results": TENDER_RESULTS,
    "companies": COMPANIES,
    "company_ratings": COMPANY_RATINGS,
    "rating_criteria": RATING_CRITERIA,
    "rating_categories": RATING_CATEGORIES,
    "company_rating_snapshots": RATING_SNAPSHOTS,
    "scrape_logs": SCRAPE_LOGS,
    "deal_pages": DEAL_PAGES,
    "listing_pages": LISTING_PAGES,
    "detail_docs": DETAIL_DOCS,
    "deal_bids": DEAL_BIDS,
}


LANDED = ("deal_pages", "listing_pages", "detail_docs", "deal_bids")

# Values of columns that an older table may lack; others are NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "tender_results": {"provider_name": "", "customer_name": "", "start_cost": 0, "deal_cost": 0},
    "companies": {"total_wins": 0, "total_contract_value": 0, "company_type": "unknown"},
}

# Sort keys of stored tables. Deals are clustered by date so that Parquet
# min/max statistics let the pushed-down recent-window filter skip whole files
# and row groups; the other tables by their keys.
CLUSTER_BY = {
    "tender_results": ("deal_date", "deal_id"),
    "companies": ("stir",),
    "company_ratings": ("company_stir", "criterion_code", "rating_date"),
}


def with_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Add the declared columns that a table lacks, with their default or NULL
    ([] for lists). Columns it has stay as they are."""
    defaults = DEFAULTS.get(name, {})
    return df.withColumns({
        f.name: (F.array() if isinstance(f.dataType, T.ArrayType) else F.lit(defaults.get(f.name))).cast(f.dataType)
        for f in SCHEMAS[name].fields if f.name not in df.columns})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a store folder. Landed feeds are read with their declared
    schema, whatever columns a file adds or lacks."""
    reader = spark.read.schema(SCHEMAS[name]) if name in LANDED else spark.read
    return reader.parquet(table_path(folder, name))


def save_table(df: DataFrame, folder: str, name: str, cluster: bool = False) -> DataFrame:
    """Write a table to a new path and read it back, which cuts the lineage.
    With ``cluster`` its rows are sorted by the table's sort keys; adaptive execution
    joins small ranges, so the number of files follows from the table's size."""
    if cluster:
        keys = CLUSTER_BY[name]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    df.write.mode("errorifexists").parquet(table_path(folder, name))
    return load_table(df.sparkSession, folder, name)


def staged(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """The same rows, written once where a folder is given, so that several results
    can use them without computing them again."""
    return df if folder is None else save_table(df, folder, name)


class Store:
    """Lazy accessor for the tables of one store folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)
