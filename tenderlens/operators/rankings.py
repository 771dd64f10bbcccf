"""Company rankings, top-k lists, search and classification checks.

Top-k lists use ``orderBy(...).limit(k)``, which Spark plans as a distributed
top-k (each task keeps k rows, one task merges them). Global gapped ranks use
the bucketed prefix counts of :mod:`tenderlens.functions.ranking`, never a
single-partition window over all companies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.functions import measures as M
from tenderlens.functions.ranking import gapped_ranks


def _number(df: DataFrame, order: list, col: str = "position") -> DataFrame:
    """Number an already limited (small) result 1..n in the given order."""
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_companies(companies: DataFrame, limit: int = 15,
                  excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> DataFrame:
    """Contractors with the most stored wins, numbered."""
    order = [F.col("total_wins").desc(), F.col("stir").asc()]
    top = (companies.where((F.col("total_wins") > 0) & M.is_contractor("company_type", excluded))
           .orderBy(*order).limit(limit))
    return (_number(top, order)
            .select("position", "canonical_name", "stir", "region", "rating_letter", "rating_score",
                    "total_wins", "total_contract_value", "avg_discount_pct", "employee_count")
            .orderBy("position"))


def company_leaderboard(companies: DataFrame) -> DataFrame:
    """Every company with wins and its gapped ranks by wins, value and score."""
    base = companies.where(F.col("total_wins") > 0).select(
        "stir", "canonical_name", "region", "rating_letter", "rating_score", "total_wins",
        "total_contract_value", "avg_discount_pct", "employee_count", "specialist_count")
    ranked = gapped_ranks(base, [("total_wins", "rank_by_wins", True),
                                 ("total_contract_value", "rank_by_volume", True),
                                 ("rating_score", "rank_by_rating", True)])
    return ranked.orderBy("rank_by_wins", "stir")


def company_position(companies: DataFrame, stir: str, top: int = 10,
                     excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> DataFrame:
    """The target's three ranks among contractors next to the leaders by wins."""
    pool = companies.where(((F.col("total_wins") > 0) | F.col("rating_score").isNotNull())
                           & M.is_contractor("company_type", excluded)).select(
        "stir", "canonical_name", "region", "rating_letter", "rating_score", "total_wins",
        "total_contract_value")
    # Leaders have at least the wins of the last of the first ``top``; where that one
    # has none on record, or there are fewer companies, all may be leaders.
    last = (pool.select("total_wins").orderBy(F.col("total_wins").desc_nulls_last()).limit(top)
            .agg(F.when(F.count("total_wins") == top, F.min("total_wins")).alias("_least")))
    shown = (pool.crossJoin(F.broadcast(last))
             .where(F.col("_least").isNull() | (F.col("total_wins") >= F.col("_least")) | (F.col("stir") == F.lit(stir))).drop("_least"))
    ranked = gapped_ranks(pool, [("total_wins", "rank_wins", True),
                                 ("total_contract_value", "rank_volume", True),
                                 ("rating_score", "rank_rating", True)], rows=shown)
    size = pool.agg(F.count(F.lit(1)).alias("total_companies"))
    return (ranked.where((F.col("rank_wins") <= top) | (F.col("stir") == F.lit(stir)))
            .crossJoin(F.broadcast(size))
            .select("stir", "canonical_name", "region", "rating_letter", "rating_score", "rank_rating",
                    "total_wins", "rank_wins", "total_contract_value", "rank_volume",
                    "total_companies")
            .orderBy("rank_wins", "stir"))


def rating_percentile(companies: DataFrame, stir: str) -> DataFrame:
    """How the focal company's score compares with all rated companies."""
    focal = (companies.where(F.col("stir") == F.lit(stir))
             .agg(F.coalesce(F.max("rating_score"), F.lit(0).cast("decimal(6,2)")).alias("focal_score")))
    rated = companies.where(F.col("rating_score").isNotNull()).select("rating_score")
    counts = (rated.crossJoin(F.broadcast(focal))
              .agg(F.count(F.lit(1)).alias("total_rated"),
                   F.count_if(F.col("rating_score") >= F.col("focal_score")).alias("at_or_above"),
                   F.count_if(F.col("rating_score") > F.col("focal_score")).alias("strictly_above")))
    top_share = F.when(F.col("total_rated") > 0,
                       F.col("at_or_above") / F.col("total_rated") * 100.0)
    return (focal.crossJoin(counts)
            .select(F.col("focal_score").cast("decimal(6,2)"), "total_rated", "at_or_above",
                    "strictly_above", top_share.alias("top_share"),
                    (F.lit(100.0) - top_share).alias("percentile")))


def region_competitors(deals: DataFrame, companies: DataFrame, limit: int = 15,
                       patterns: Iterable[str] = vocab.CAPITAL_PATTERNS,
                       excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> DataFrame:
    """Contractors ranked by all-time capital-region wins."""
    per = (deals.where(M.in_capital("region", patterns) & F.col("provider_stir").isNotNull())
           .groupBy("provider_stir")
           .agg(F.count(F.lit(1)).alias("wins"),
                M.whole(F.sum("deal_cost")).alias("volume"),
                F.round(F.avg(M.discount_or_zero()), 2).try_cast("decimal(7,2)").alias("avg_discount")))
    c = companies.where(M.is_contractor("company_type", excluded))
    return (per.join(c, per["provider_stir"] == c["stir"], "inner")
            .orderBy(F.col("wins").desc(), F.col("stir").asc())
            .limit(limit)
            .select("canonical_name", "stir", "rating_letter", "rating_score", "wins", "volume",
                    "employee_count", "avg_discount"))


def search_companies(companies: DataFrame, term: str, limit: int = 10) -> DataFrame:
    """Companies whose name or any alias contains ``term``, ignoring case.

    The term is literal text; each alias is matched on its own.
    """
    t = F.lit(term.lower())
    hit = ((F.instr(F.lower(F.coalesce(F.col("canonical_name"), F.lit(""))), t) > 0)
           | F.exists(F.coalesce(F.col("raw_names"), F.array().cast("array<string>")),
                      lambda a: F.instr(F.lower(a), t) > 0))
    return (companies.where(F.coalesce(hit, F.lit(False)))
            .orderBy(F.col("total_wins").desc_nulls_last(), F.col("stir").asc())
            .limit(limit)
            .select("stir", "canonical_name", "company_type", "total_wins", "total_contract_value",
                    "rating_letter"))


def company_type_distribution(companies: DataFrame) -> DataFrame:
    """Companies per type, largest first."""
    return (companies.groupBy("company_type").agg(F.count(F.lit(1)).alias("companies"))
            .orderBy(F.col("companies").desc(), F.col("company_type").asc()))


def unclassified_winners(companies: DataFrame) -> DataFrame:
    """Companies still typed 'unknown' although they have wins."""
    return companies.agg(
        F.count_if((F.col("company_type") == "unknown") & (F.col("total_wins") > 0))
        .alias("unclassified_winners"))


def top_non_contractors(companies: DataFrame, limit: int = 10,
                        excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> DataFrame:
    """Non-contractor companies with the most wins (a classification check)."""
    return (companies.where(M.is_non_contractor("company_type", excluded) & (F.col("total_wins") > 0))
            .orderBy(F.col("total_wins").desc(), F.col("stir").asc())
            .limit(limit)
            .select("canonical_name", "stir", "company_type", "total_wins", "total_contract_value"))


def high_impact_non_contractors(companies: DataFrame, min_wins: int = 50,
                                excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> DataFrame:
    """All non-contractor companies with wins above a threshold (no limit)."""
    return (companies.where(M.is_non_contractor("company_type", excluded)
                            & (F.col("total_wins") > min_wins))
            .orderBy(F.col("total_wins").desc(), F.col("stir").asc())
            .select("canonical_name", "stir", "company_type", "total_wins"))


def select_detail_backlog(companies: DataFrame, ratings: DataFrame, limit: int = 200) -> DataFrame:
    """Rated companies with no rating rows, tender winners first."""
    rated = ratings.select(F.col("company_stir").alias("stir")).distinct()
    cand = (companies.where(F.col("rating_score").isNotNull() & F.col("total_wins").isNotNull())
            .join(rated, "stir", "left_anti"))
    winner = F.col("total_wins") > 0
    # Winners sort by wins only (score is ignored for them); non-winners by score.
    order = [F.when(winner, 0).otherwise(1).asc(),
             F.when(winner, F.col("total_wins")).desc_nulls_last(),
             F.when(~winner, F.col("rating_score")).desc_nulls_last(),
             F.col("stir").asc()]
    top = cand.orderBy(*order).limit(limit)
    return (_number(top, order)
            .select("position", "stir", "total_wins", "rating_score")
            .orderBy("position"))


def next_grade_gap(companies: DataFrame, stirs: Iterable[str], target: float = 40) -> DataFrame:
    """Points each listed company still needs to reach the target score."""
    keys = sorted(set(stirs))
    score = F.col("rating_score")
    gap = F.when(score.isNull() | (score == 0), F.lit(5).cast("decimal(8,2)")).otherwise(
        (F.lit(target).cast("decimal(8,2)") - score).cast("decimal(8,2)"))
    return (companies.where(F.col("stir").isin(keys))
            .select("stir", "rating_score", gap.alias("gap")))


# Reference SQL (DuckDB dialect) of what the queries above return, over the
# stored tables registered as views by name.

CONTRACTOR_SQL = "coalesce(company_type NOT IN ('consultant', 'laboratory', 'assessor', 'other'), false)"
NON_CONTRACTOR_SQL = "coalesce(company_type IN ('consultant', 'laboratory', 'assessor', 'other'), false)"
# The packaged jobs' report subjects: the contractors with the most wins.
SUBJECTS_SQL = (f"SELECT stir FROM companies WHERE total_wins > 0 AND {CONTRACTOR_SQL} "
                "ORDER BY total_wins DESC, stir LIMIT {n}")
FOCAL_SQL = SUBJECTS_SQL.replace("{n}", "1")

TOP_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_wins DESC, stir) AS INTEGER) AS position,
       canonical_name, stir, region, rating_letter, rating_score, total_wins, total_contract_value,
       avg_discount_pct, employee_count
FROM companies WHERE total_wins > 0 AND {CONTRACTOR_SQL}
ORDER BY total_wins DESC, stir LIMIT 15
"""

COMPANY_LEADERBOARD_SQL = """
SELECT stir, canonical_name, region, rating_letter, rating_score, total_wins, total_contract_value,
       avg_discount_pct, employee_count, specialist_count,
       CAST(rank() OVER (ORDER BY total_wins DESC) AS INTEGER) AS rank_by_wins,
       CAST(rank() OVER (ORDER BY total_contract_value DESC) AS INTEGER) AS rank_by_volume,
       CAST(rank() OVER (ORDER BY rating_score DESC NULLS LAST) AS INTEGER) AS rank_by_rating
FROM companies WHERE total_wins > 0
"""

COMPANY_POSITION_SQL = f"""
WITH pool AS (
  SELECT * FROM companies WHERE (total_wins > 0 OR rating_score IS NOT NULL) AND {CONTRACTOR_SQL}),
r AS (
  SELECT stir, canonical_name, region, rating_letter, rating_score,
         CAST(rank() OVER (ORDER BY rating_score DESC NULLS LAST) AS INTEGER) AS rank_rating,
         total_wins, CAST(rank() OVER (ORDER BY total_wins DESC NULLS LAST) AS INTEGER) AS rank_wins,
         total_contract_value,
         CAST(rank() OVER (ORDER BY total_contract_value DESC NULLS LAST) AS INTEGER) AS rank_volume,
         count(*) OVER () AS total_companies
  FROM pool)
SELECT * FROM r WHERE rank_wins <= 10 OR stir = ({FOCAL_SQL})
ORDER BY rank_wins, stir
"""

RATING_PERCENTILE_SQL = f"""
WITH f AS (SELECT coalesce((SELECT max(rating_score) FROM companies WHERE stir = ({FOCAL_SQL})),
                           CAST(0 AS DECIMAL(6,2))) AS focal_score),
c AS (SELECT count(*) AS total_rated,
             count(*) FILTER (WHERE rating_score >= f.focal_score) AS at_or_above,
             count(*) FILTER (WHERE rating_score > f.focal_score) AS strictly_above
      FROM companies, f WHERE rating_score IS NOT NULL)
SELECT CAST(f.focal_score AS DECIMAL(6,2)) AS focal_score, total_rated, at_or_above, strictly_above,
       CASE WHEN total_rated > 0 THEN at_or_above * 100.0 / total_rated END AS top_share,
       CASE WHEN total_rated > 0 THEN 100.0 - at_or_above * 100.0 / total_rated END AS percentile
FROM f, c
"""

REGION_COMPETITORS_SQL = f"""
WITH d AS (
  SELECT provider_stir, count(*) AS wins, CAST(round(sum(deal_cost), 0) AS BIGINT) AS volume,
         CAST(round(avg(CASE WHEN start_cost > 0 THEN (start_cost - deal_cost) / start_cost * 100
                             ELSE 0 END), 2) AS DECIMAL(7,2)) AS avg_discount
  FROM tender_results
  WHERE provider_stir IS NOT NULL AND (lower(region) LIKE '%toshkent%' OR lower(region) LIKE '%тошкент%'
        OR lower(region) LIKE '%ташкент%')
  GROUP BY 1)
SELECT c.canonical_name, c.stir, c.rating_letter, c.rating_score, d.wins, d.volume, c.employee_count,
       d.avg_discount
FROM d JOIN companies c ON d.provider_stir = c.stir
WHERE {CONTRACTOR_SQL.replace('company_type', 'c.company_type')}
ORDER BY d.wins DESC, c.stir LIMIT 15
"""

SEARCH_COMPANIES_SQL = """
SELECT stir, canonical_name, company_type, total_wins, total_contract_value, rating_letter
FROM companies
WHERE contains(lower(coalesce(canonical_name, '')), 'qurilish')
   OR len(list_filter(coalesce(raw_names, []), lambda a: contains(lower(a), 'qurilish'))) > 0
ORDER BY total_wins DESC NULLS LAST, stir LIMIT 10
"""

COMPANY_TYPE_DISTRIBUTION_SQL = """
SELECT company_type, count(*) AS companies FROM companies GROUP BY 1 ORDER BY 2 DESC, 1
"""

UNCLASSIFIED_WINNERS_SQL = """
SELECT count(*) FILTER (WHERE company_type = 'unknown' AND total_wins > 0) AS unclassified_winners
FROM companies
"""

TOP_NON_CONTRACTORS_SQL = f"""
SELECT canonical_name, stir, company_type, total_wins, total_contract_value FROM companies
WHERE {NON_CONTRACTOR_SQL} AND total_wins > 0 ORDER BY total_wins DESC, stir LIMIT 10
"""

HIGH_IMPACT_NON_CONTRACTORS_SQL = f"""
SELECT canonical_name, stir, company_type, total_wins FROM companies
WHERE {NON_CONTRACTOR_SQL} AND total_wins > 50 ORDER BY total_wins DESC, stir
"""

SELECT_DETAIL_BACKLOG_SQL = """
WITH c AS (
  SELECT stir, total_wins, rating_score FROM companies
  WHERE rating_score IS NOT NULL AND total_wins IS NOT NULL
    AND stir NOT IN (SELECT company_stir FROM company_ratings))
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN total_wins > 0 THEN 0 ELSE 1 END,
                               CASE WHEN total_wins > 0 THEN total_wins END DESC NULLS LAST,
                               CASE WHEN total_wins > 0 THEN NULL ELSE rating_score END DESC NULLS LAST,
                               stir) AS INTEGER) AS position,
       stir, total_wins, rating_score
FROM c ORDER BY position LIMIT 200
"""

NEXT_GRADE_GAP_SQL = f"""
SELECT stir, rating_score,
       CAST(CASE WHEN rating_score IS NULL OR rating_score = 0 THEN 5 ELSE 40 - rating_score END
            AS DECIMAL(8,2)) AS gap
FROM companies WHERE stir IN ({SUBJECTS_SQL.replace('{n}', '3')})
"""
