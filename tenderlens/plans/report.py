"""The market report: five sections of named tables, written with a manifest.

The report is a list of lazy DataFrames over shared inputs; nothing runs
until the tables are written. The manifest's row counts are one Spark job
(a union of per-table counts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens import vocab
from tenderlens.functions import measures as M
from tenderlens.operators import market, profile, rankings


@dataclass
class ReportTable:
    section: str
    table_name: str
    position: int
    frame: DataFrame


def build_report(deals: DataFrame, companies: DataFrame, ratings: DataFrame, criteria: DataFrame,
                 categories: DataFrame, focal: str, peers: Sequence[str], as_of: dt.date,
                 months: int = 12) -> list[ReportTable]:
    """Assemble the report for a focal company and its peers (may be empty)."""
    r = (ratings, criteria, categories)
    sections: list[tuple[str, list[tuple[str, DataFrame]]]] = [
        ("market", [
            ("market_kpis", market.market_kpis(deals, companies, as_of, months)),
            ("monthly_trend", market.monthly_trend(deals, as_of, months)),
            ("regional_distribution", market.regional_distribution(deals, as_of, months)),
            ("top_customers", market.top_customers(deals, as_of, months)),
            ("rating_distribution", market.rating_distribution(companies)),
        ]),
        ("leaders", [("top_companies", rankings.top_companies(companies))]),
        ("profile", [
            ("company_card", profile.company_card(companies, [focal])),
            ("rating_percentile", rankings.rating_percentile(companies, focal)),
            ("benchmark_gap", profile.benchmark_gap(*r, companies, [focal])),
            ("indicator_gaps", profile.indicator_gaps(*r, [focal])),
        ]),
        ("competitors", [("region_competitors", rankings.region_competitors(deals, companies))]
         + ([("peer_comparison", profile.peer_comparison(companies, focal, list(peers))),
             ("peer_ratings_pivot", profile.peer_ratings_pivot(*r, companies, [focal, *peers]))]
            if peers else [])),
        ("recommendations", [
            ("region_top_customers", market.region_top_customers(deals, as_of, months)),
            ("big_region_tenders", market.big_region_tenders(deals, companies, as_of)),
            ("next_grade_gap", rankings.next_grade_gap(companies, [focal])),
            ("indicator_gaps", profile.indicator_gaps(*r, [focal], limit=10)),
        ]),
    ]
    return [ReportTable(sec, name, i + 1, df)
            for sec, tables in sections for i, (name, df) in enumerate(tables)]


def manifest(tables: list[ReportTable]) -> DataFrame:
    """Section, table, position and row count of every report table."""
    parts = [t.frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t.section).alias("section"), F.lit(t.table_name).alias("table_name"),
        F.lit(t.position).alias("position"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def _flat_for_text(df: DataFrame) -> DataFrame:
    """Complex columns as JSON text, for formats that hold only scalars."""
    def column(name: str) -> Column:
        return F.col(f"`{name.replace('`', '``')}`")  # a company's name may hold a dot

    return df.select(*[F.to_json(column(f.name)).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else column(f.name) for f in df.schema.fields])


def _write_table(df: DataFrame, path: str, fmt: str) -> int:
    """Write one table to a new path and return its number of rows."""
    written = Observation()
    rows = (_flat_for_text(df) if fmt == "csv" else df).observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("errorifexists").format(fmt).options(**({"header": True} if fmt == "csv" else {})).save(path)
    return written.get["rows"]


def write_report(tables: list[ReportTable], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write every table to ``folder/<section>/<table_name>`` and the manifest
    to ``folder/_manifest``; returns the manifest as written. Existing paths
    are never replaced."""
    spark = tables[0].frame.sparkSession
    rows = [(t.section, t.table_name, t.position, _write_table(t.frame, f"{folder}/{t.section}/{t.table_name}", fmt))
            for t in tables]
    man = spark.createDataFrame(rows, "section string, table_name string, position int, row_count long")
    man.coalesce(1).write.mode("errorifexists").format(fmt).option("header", True).save(f"{folder}/_manifest")
    return man


@contextmanager
def _exact_column_names(spark: SparkSession) -> Iterator[None]:
    """Company names become column names, and may differ only in case."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def comparison_report(deals: DataFrame, companies: DataFrame, ratings: DataFrame, criteria: DataFrame,
                      categories: DataFrame, stirs: Sequence[str], as_of: dt.date, folder: str,
                      fmt: str = "parquet") -> DataFrame:
    """Write the comparison of at least two companies to ``folder/<table_name>``: stored
    figures, rating points with one column per company, common buyers and monthly deals.
    Returns a manifest of the tables. Existing paths are never replaced."""
    spark = companies.sparkSession
    with _exact_column_names(spark):
        tables = {
            "summary": profile.compare_summary(companies, stirs),
            "rating_comparison": profile.pivot_wide(
                profile.compare_ratings_pivot(ratings, criteria, categories, companies, stirs)),
            "common_customers": profile.common_customers(deals, stirs),
            "monthly_comparison": profile.compare_monthly(deals, companies, stirs, as_of),
        }
        rows = [(position, name, _write_table(df, f"{folder}/{name}", fmt), df.columns)
                for position, (name, df) in enumerate(tables.items(), 1)]
    return spark.createDataFrame(rows, "position int, table_name string, row_count long, column_names array<string>")


def flag_report_rows(df: DataFrame, focal: str | None = None,
                     patterns: Sequence[str] = vocab.CAPITAL_PATTERNS,
                     letters: Sequence[str] = vocab.RATING_LETTERS,
                     ahead_above: float = 0.0, behind_below: float = -5.0,
                     potential_above: float = 1.0, levels: Sequence[float] = (1.0, 2.0)) -> DataFrame:
    """Add highlight flags for the columns a report table has:

    * ``letter_ordinal``: 1-based place of ``rating_letter`` among the letters,
      best first (NULL when unknown);
    * ``is_focal``: the row's company is the focal one;
    * ``in_capital``: the row's region is a capital-region spelling;
    * ``ahead`` / ``behind``: the benchmark difference ``diff`` is above
      ``ahead_above`` / below ``behind_below``;
    * ``high_potential``: ``potential`` is above ``potential_above``;
    * ``recommendation_level``: how many of the ``levels`` ``potential`` reaches.
    """
    cols = set(df.columns)
    out = df
    if "rating_letter" in cols:
        pos = F.array_position(F.array(*[F.lit(x) for x in letters]), F.col("rating_letter"))
        out = out.withColumn("letter_ordinal", F.when(pos > 0, pos.cast("int")))
    key = next((c for c in ("stir", "company_stir", "provider_stir") if c in cols), None)
    if key and focal is not None:
        out = out.withColumn("is_focal", F.coalesce(F.col(key) == F.lit(focal), F.lit(False)))
    if "region" in cols:
        out = out.withColumn("in_capital", M.in_capital("region", patterns))
    if "diff" in cols:
        out = (out.withColumn("ahead", F.coalesce(F.col("diff") > ahead_above, F.lit(False)))
               .withColumn("behind", F.coalesce(F.col("diff") < behind_below, F.lit(False))))
    if "potential" in cols:
        out = out.withColumn("high_potential", F.coalesce(F.col("potential") > potential_above, F.lit(False)))
        reached = [F.when(F.col("potential") >= level, 1).otherwise(0) for level in levels]
        out = out.withColumn("recommendation_level", sum(reached, F.lit(0)))
    return out
