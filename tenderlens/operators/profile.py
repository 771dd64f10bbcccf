"""Company profiles, rating analysis and comparisons.

Functions take an optional list of STIRs; ``None`` profiles every company in
one job, so per-company limits become windows partitioned by company (which
Spark limits per partition before the shuffle) rather than one query per
company. The six rating categories are a fixed dimension and are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import measures as M


def _keep(df: DataFrame, col: str, stirs: Iterable[str] | None) -> DataFrame:
    if stirs is None:
        return df
    return df.where(F.col(col).isin(sorted(set(stirs))))


def _need_two(stirs: Sequence[str] | None) -> list[str]:
    keys = list(dict.fromkeys(stirs or []))
    if len(keys) < 2:
        raise ValueError("a comparison needs at least two STIRs")
    return keys


def company_card(companies: DataFrame, stirs: Iterable[str] | None = None,
                 report_form: bool = False) -> DataFrame:
    """Identity, rating, stored tender statistics and headcounts per company;
    the report's form leaves out the date range and active regions."""
    cols = ["canonical_name", "stir", "region", "rating_letter", "rating_score", "total_wins",
            "total_contract_value", "avg_discount_pct", "employee_count", "specialist_count"]
    if not report_form:
        cols += ["first_tender_date", "last_tender_date", "active_regions", "source"]
    return _keep(companies, "stir", stirs).select(*cols)


def company_top_contracts(deals: DataFrame, stirs: Iterable[str] | None = None,
                          limit: int = 10) -> DataFrame:
    """Each company's largest contracts of all time, numbered per company."""
    d = _keep(deals.where(F.col("provider_stir").isNotNull()), "provider_stir", stirs)
    w = Window.partitionBy("provider_stir").orderBy(F.col("deal_cost").desc(), F.col("deal_id").asc())
    return (d.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= limit)
            .select("provider_stir", "position", "deal_id", "deal_date", "customer_name",
                    "deal_description", "start_cost", "deal_cost",
                    M.stored_discount().alias("discount_pct"), "participants_count"))


def company_monthly_activity(deals: DataFrame, as_of, stirs: Iterable[str] | None = None,
                             months: int = 12) -> DataFrame:
    """Each company's tenders and volume per month of the recent window."""
    d = _keep(deals.where(M.recent(as_of, months) & F.col("provider_stir").isNotNull()),
              "provider_stir", stirs)
    return (d.groupBy("provider_stir", M.month().alias("month"))
            .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume"))
            .orderBy("provider_stir", "month"))


def company_top_customers(deals: DataFrame, stirs: Iterable[str] | None = None,
                          limit: int = 10) -> DataFrame:
    """Each company's most frequent buyers of all time, with volume."""
    d = _keep(deals.where(F.col("provider_stir").isNotNull()), "provider_stir", stirs)
    g = (d.groupBy("provider_stir", "customer_name")
         .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume")))
    w = Window.partitionBy("provider_stir").orderBy(F.col("tenders").desc(), F.col("customer_name").asc())
    return (g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
            .orderBy("provider_stir", "_rn").drop("_rn"))


def joined_ratings(ratings: DataFrame, criteria: DataFrame, categories: DataFrame) -> DataFrame:
    """Rating rows with their criterion and category; unmatched rows drop out."""
    crit = criteria.select("criterion_code", "category_code",
                           F.col("name_uz").alias("indicator_name"),
                           F.col("display_order").alias("criterion_order"))
    cat = categories.select("category_code", F.col("name_ru").alias("category_name"),
                            F.col("name_uz").alias("category_name_uz"), "display_order")
    # The six categories are a fixed dimension and always broadcast; the
    # criteria dictionary grows with codes first seen in documents, so its
    # join strategy is left to adaptive execution's runtime size check.
    return (ratings.join(crit, "criterion_code", "inner")
            .join(F.broadcast(cat), "category_code", "inner"))


def _pct(earned: Column, maxp: Column, empty_as_zero: bool) -> Column:
    pct = F.round(earned / maxp * 100, 1)
    if empty_as_zero:
        return F.when(maxp > 0, pct).otherwise(F.lit(0)).cast("decimal(6,1)")
    return F.when(maxp > 0, pct).cast("decimal(6,1)")


def rating_breakdown(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                     stirs: Iterable[str] | None = None, empty_as_zero: bool = True) -> DataFrame:
    """Earned and maximum points per company and category, with the percentage.

    With a zero or missing maximum the profile shows 0 (``empty_as_zero``) and
    the report shows NULL.
    """
    j = joined_ratings(_keep(ratings, "company_stir", stirs), criteria, categories)
    g = (j.groupBy("company_stir", "category_code", "category_name", "display_order")
         .agg(F.round(F.sum("earned_points"), 2).cast("decimal(10,2)").alias("earned_points"),
              F.round(F.sum("max_points"), 2).cast("decimal(10,2)").alias("max_points")))
    return (g.withColumn("pct", _pct(F.col("earned_points"), F.col("max_points"), empty_as_zero))
            .select("company_stir", "category_code", "category_name", "display_order",
                    "earned_points", "max_points", "pct")
            .orderBy("company_stir", "display_order", "category_code"))


def rating_indicators(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                      stirs: Iterable[str] | None = None, order: str = "report") -> DataFrame:
    """Each company's indicators with category, name, raw value and points.

    ``order="report"``: category order, then maximum points descending (NULLs
    last); ``order="profile"``: category order, then the criterion's own
    display order (NULLs last).
    """
    j = joined_ratings(_keep(ratings, "company_stir", stirs), criteria, categories)
    second = (F.col("max_points").desc_nulls_last() if order == "report"
              else F.col("criterion_order").asc_nulls_last())
    return (j.select("company_stir", "criterion_code", "rating_date", "category_name",
                     "indicator_name", "raw_value", "earned_points", "max_points",
                     F.col("display_order").alias("_o"), "criterion_order")
            .orderBy("company_stir", "_o", second, "criterion_code", "rating_date")
            .drop("_o", "criterion_order"))


def top_rated_benchmark(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                        companies: DataFrame, n: int = 50) -> DataFrame:
    """Average category points and percentage of the ``n`` best-rated companies."""
    members = (companies.orderBy(F.col("rating_score").desc_nulls_last(), F.col("stir").asc())
               .limit(n).select(F.col("stir").alias("company_stir")))
    j = joined_ratings(ratings.join(F.broadcast(members), "company_stir", "left_semi"),
                       criteria, categories)
    per = (j.groupBy("company_stir", "category_code", "category_name", "display_order")
           .agg(F.sum("earned_points").alias("e"), F.sum("max_points").alias("m")))
    ratio = F.when(F.col("m") > 0, F.col("e") / F.col("m") * 100)
    return (per.groupBy("category_code", "category_name", "display_order")
            .agg(F.round(F.avg("e"), 2).cast("decimal(10,2)").alias("avg_earned"),
                 F.round(F.avg("m"), 2).cast("decimal(10,2)").alias("avg_max"),
                 F.round(F.avg(ratio), 1).cast("decimal(6,1)").alias("avg_pct"))
            .orderBy("display_order", "category_code"))


def benchmark_gap(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                  companies: DataFrame, stirs: Iterable[str] | None = None, n: int = 50) -> DataFrame:
    """Each company's category percentage against the top-rated benchmark."""
    mine = rating_breakdown(ratings, criteria, categories, stirs, empty_as_zero=False)
    bench = top_rated_benchmark(ratings, criteria, categories, companies, n)
    # The benchmark has one row per category: a bounded, broadcastable table.
    b = bench.select("category_code", F.col("avg_pct").alias("benchmark_pct"))
    has_bench = bench.agg(F.count(F.lit(1)).alias("_nb"))
    return (mine.join(F.broadcast(b), "category_code", "left")
            .crossJoin(F.broadcast(has_bench)).where(F.col("_nb") > 0)
            .select("company_stir", "category_code", F.col("pct").alias("company_pct"),
                    "benchmark_pct",
                    (F.col("pct") - F.col("benchmark_pct")).cast("decimal(7,1)").alias("diff"))
            .orderBy("company_stir", "category_code"))


def indicator_gaps(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                   stirs: Iterable[str] | None = None, category: str = "competitiveness",
                   limit: int | None = None) -> DataFrame:
    """Indicators of one category ranked by points still to gain."""
    j = joined_ratings(_keep(ratings, "company_stir", stirs), criteria, categories)
    d = (j.where((F.col("category_code") == category) & (F.col("max_points") > 0))
         .select("company_stir", "criterion_code", "rating_date",
                 F.substring("indicator_name", 1, 80).alias("indicator_name"), "raw_value",
                 "earned_points", "max_points",
                 (F.col("max_points") - F.coalesce(F.col("earned_points"), F.lit(0)))
                 .cast("decimal(7,2)").alias("potential")))
    w = Window.partitionBy("company_stir").orderBy(F.col("potential").desc(), F.col("criterion_code").asc(),
                                                   F.col("rating_date").asc())
    d = d.withColumn("_rn", F.row_number().over(w))
    if limit is not None:
        d = d.where(F.col("_rn") <= limit)
    return d.orderBy("company_stir", "_rn").drop("_rn")


def company_profiles(companies: DataFrame, deals: DataFrame, ratings: DataFrame, criteria: DataFrame,
                     categories: DataFrame, as_of) -> DataFrame:
    """One document per company: its card and the lists of its largest contracts, rating
    per category, indicators, monthly activity and main buyers ([] without any)."""
    known = companies.select("stir")

    def listed(rows: DataFrame, key: str, name: str, order: Sequence[str | Column], fields: Sequence[str]) -> DataFrame:
        item = F.struct(F.struct(*order).alias("at"), F.struct(*fields).alias("item"))
        return (rows.withColumnRenamed(key, "stir").join(known, "stir", "left_semi").groupBy("stir")
                .agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["item"]).alias(name)))

    rating_tables = ratings, criteria, categories
    lists = [
        listed(company_top_contracts(deals), "provider_stir", "top_contracts", ["position"],
               ["deal_id", "deal_date", "customer_name", "deal_description", "start_cost", "deal_cost", "discount_pct",
                "participants_count"]),
        listed(rating_breakdown(*rating_tables), "company_stir", "rating_breakdown", ["display_order", "category_code"],
               ["category_name", "earned_points", "max_points", "pct"]),
        listed(joined_ratings(*rating_tables), "company_stir", "indicators",
               ["display_order", "category_code", "criterion_code", "rating_date"],
               ["criterion_code", "rating_date", "indicator_name", "raw_value", "earned_points", "max_points"]),
        listed(company_monthly_activity(deals, as_of), "provider_stir", "monthly_activity", ["month"],
               ["month", "tenders", "volume"]),
        listed(company_top_customers(deals), "provider_stir", "top_customers", [-F.col("tenders"), "customer_name"],
               ["customer_name", "tenders", "volume"]),
    ]
    card = company_card(companies)
    out = card
    for part in lists:
        out = out.join(part, "stir", "left")
    return out.select("stir", *[c for c in card.columns if c != "stir"],
                      *[F.coalesce(part.columns[1], F.array()).alias(part.columns[1]) for part in lists])


def compare_summary(companies: DataFrame, stirs: Sequence[str]) -> DataFrame:
    """Stored figures of the chosen companies, most wins first."""
    keys = _need_two(stirs)
    return (companies.where(F.col("stir").isin(keys))
            .select("canonical_name", "stir", "rating_letter", "rating_score", "total_wins",
                    "total_contract_value", "avg_discount_pct", "employee_count", "specialist_count",
                    "region")
            .orderBy(F.col("total_wins").desc_nulls_last(), F.col("stir").asc()))


def peer_comparison(companies: DataFrame, focal: str, stirs: Sequence[str]) -> DataFrame:
    """The focal company and its peers, focal first, then in the caller's order."""
    order = list(dict.fromkeys([focal, *[s for s in stirs if s != focal]]))
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("stir")).cast("int")
    return (companies.where(F.col("stir").isin(order))
            .select("canonical_name", "stir", "rating_letter", "rating_score", "total_wins",
                    M.whole(F.col("total_contract_value")).alias("total_contract_value"),
                    "avg_discount_pct", "employee_count", "specialist_count", "region",
                    pos.alias("position"))
            .orderBy("position"))


def _ratings_by_company_category(ratings, criteria, categories, companies, keys):
    j = joined_ratings(ratings.where(F.col("company_stir").isin(keys)), criteria, categories)
    c = companies.where(F.col("stir").isin(keys)).select(
        F.col("stir").alias("company_stir"), F.col("canonical_name").alias("company_name"))
    return (j.join(c, "company_stir", "inner")
            .groupBy("company_stir", "company_name", "category_code", "category_name")
            .agg(F.round(F.sum("earned_points"), 2).alias("earned")))


def compare_ratings_pivot(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                          companies: DataFrame, stirs: Sequence[str]) -> DataFrame:
    """Long form of the comparison pivot: earned points per category name and
    company name; on a name clash the first non-NULL value in STIR order wins."""
    keys = _need_two(stirs)
    per = _ratings_by_company_category(ratings, criteria, categories, companies, keys)
    return (per.where(F.col("earned").isNotNull())
            .groupBy("category_name", "company_name")
            .agg(F.min_by("earned", "company_stir").cast("decimal(10,2)").alias("earned_points"))
            .orderBy("category_name", "company_name"))


def peer_ratings_pivot(ratings: DataFrame, criteria: DataFrame, categories: DataFrame,
                       companies: DataFrame, stirs: Sequence[str]) -> DataFrame:
    """Long form of the report's peer pivot: companies sharing a name summed."""
    keys = list(dict.fromkeys(stirs))
    per = _ratings_by_company_category(ratings, criteria, categories, companies, keys)
    return (per.groupBy("category_name", "company_name")
            .agg(F.sum("earned").cast("decimal(12,2)").alias("earned_points"))
            .where(F.col("earned_points").isNotNull())
            .orderBy("category_name", "company_name"))


def pivot_wide(long: DataFrame, value: str = "earned_points") -> DataFrame:
    """Wide pivot of a long (category_name, company_name, value) table:
    categories as rows, names as columns, both sorted by label.

    The column set depends on the data, so the names are read first (one
    small distinct query bounded by the number of chosen companies).
    """
    names = sorted(r[0] for r in long.select("company_name").distinct().collect())
    return (long.groupBy("category_name").pivot("company_name", names).agg(F.first(value))
            .orderBy("category_name"))


def common_customers(deals: DataFrame, stirs: Sequence[str], limit: int = 20) -> DataFrame:
    """Buyers served by more than one of the chosen companies."""
    keys = _need_two(stirs)
    return (deals.where(F.col("provider_stir").isin(keys))
            .groupBy("customer_name")
            .agg(F.count_distinct("provider_stir").alias("providers"),
                 F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume"))
            .where(F.col("providers") > 1)
            .orderBy(F.col("tenders").desc(), F.col("customer_name").asc())
            .limit(limit))


def compare_monthly(deals: DataFrame, companies: DataFrame, stirs: Sequence[str], as_of,
                    months: int = 12) -> DataFrame:
    """Monthly tenders and volume of the chosen companies, side by side."""
    keys = _need_two(stirs)
    d = deals.where(M.recent(as_of, months) & F.col("provider_stir").isin(keys))
    c = companies.where(F.col("stir").isin(keys)).select(
        F.col("stir").alias("provider_stir"), "canonical_name")
    return (d.groupBy("provider_stir", M.month().alias("month"))
            .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume"))
            .join(c, "provider_stir", "inner")
            .select("provider_stir", "canonical_name", "month", "tenders", "volume")
            .orderBy("month", "provider_stir"))


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Change in earned points of each company and indicator between
    consecutive rating dates (companies rated once give no rows)."""
    key = ["company_stir", "criterion_code", "rating_date"]
    r = ratings.dropDuplicates(key).select(*key, "earned_points")
    w = Window.partitionBy("company_stir", "criterion_code").orderBy("rating_date")
    return (r.select(*key,
                     F.lag("rating_date").over(w).alias("prev_rating_date"),
                     F.lag("earned_points").over(w).alias("prev_earned"),
                     F.col("earned_points").alias("earned"))
            .where(F.col("prev_rating_date").isNotNull())
            .select(*key, "prev_rating_date", "prev_earned", "earned",
                    (F.col("earned") - F.col("prev_earned")).cast("decimal(7,2)").alias("change"))
            .orderBy(*key))


# Reference SQL (DuckDB dialect) of what the queries above return, over the
# stored tables registered as views by name; ``{as_of}`` is an ISO date and
# ``{subjects}`` a query giving the chosen STIRs.

JOINED_RATINGS_SQL = """
SELECT r.*, cr.category_code, cr.name_uz AS indicator_name, cat.name_ru AS category_name, cat.display_order
FROM company_ratings r
JOIN rating_criteria cr ON r.criterion_code = cr.criterion_code
JOIN rating_categories cat ON cr.category_code = cat.category_code
"""

COMPANY_CARD_SQL = """
SELECT canonical_name, stir, region, rating_letter, rating_score, total_wins, total_contract_value,
       avg_discount_pct, employee_count, specialist_count, first_tender_date, last_tender_date,
       active_regions, source
FROM companies
"""

COMPANY_TOP_CONTRACTS_SQL = """
SELECT * FROM (
  SELECT provider_stir,
         CAST(row_number() OVER (PARTITION BY provider_stir ORDER BY deal_cost DESC, deal_id) AS INTEGER)
           AS position,
         deal_id, deal_date, customer_name, deal_description, start_cost, deal_cost,
         CAST(CASE WHEN start_cost > 0 THEN round((start_cost - deal_cost) / start_cost * 100, 2) ELSE 0 END
              AS DECIMAL(5,2)) AS discount_pct,
         participants_count
  FROM tender_results WHERE provider_stir IS NOT NULL)
WHERE position <= 10
"""

COMPANY_MONTHLY_ACTIVITY_SQL = """
SELECT provider_stir, strftime(deal_date, '%Y-%m') AS month, count(*) AS tenders,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results
WHERE deal_date >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) AND provider_stir IS NOT NULL
GROUP BY 1, 2
"""

COMPANY_TOP_CUSTOMERS_SQL = """
SELECT provider_stir, customer_name, tenders, volume FROM (
  SELECT provider_stir, customer_name, count(*) AS tenders, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume,
         row_number() OVER (PARTITION BY provider_stir ORDER BY count(*) DESC, customer_name) AS rn
  FROM tender_results WHERE provider_stir IS NOT NULL GROUP BY 1, 2)
WHERE rn <= 10
"""

RATING_BREAKDOWN_SQL = f"""
WITH j AS ({JOINED_RATINGS_SQL}),
g AS (
  SELECT company_stir, category_code, category_name, display_order,
         CAST(round(sum(earned_points), 2) AS DECIMAL(10,2)) AS earned_points,
         CAST(round(sum(max_points), 2) AS DECIMAL(10,2)) AS max_points
  FROM j GROUP BY 1, 2, 3, 4)
SELECT *, CAST(CASE WHEN max_points > 0 THEN round(earned_points / max_points * 100, 1) ELSE 0 END
               AS DECIMAL(6,1)) AS pct
FROM g
"""

RATING_INDICATORS_SQL = f"""
SELECT company_stir, criterion_code, rating_date, category_name, indicator_name, raw_value,
       earned_points, max_points
FROM ({JOINED_RATINGS_SQL})
"""

TOP_RATED_BENCHMARK_SQL = f"""
WITH m AS (SELECT stir FROM companies ORDER BY rating_score DESC NULLS LAST, stir LIMIT 50),
j AS ({JOINED_RATINGS_SQL}),
per AS (
  SELECT company_stir, category_code, category_name, display_order,
         sum(earned_points) AS e, sum(max_points) AS mx
  FROM j WHERE company_stir IN (SELECT stir FROM m) GROUP BY 1, 2, 3, 4)
SELECT category_code, category_name, display_order,
       CAST(round(avg(e), 2) AS DECIMAL(10,2)) AS avg_earned,
       CAST(round(avg(mx), 2) AS DECIMAL(10,2)) AS avg_max,
       CAST(round(avg(CASE WHEN mx > 0 THEN e / mx * 100 END), 1) AS DECIMAL(6,1)) AS avg_pct
FROM per GROUP BY 1, 2, 3
"""

BENCHMARK_GAP_SQL = f"""
WITH j AS ({JOINED_RATINGS_SQL}),
mine AS (
  SELECT company_stir, category_code,
         CAST(CASE WHEN sum(max_points) > 0
                   THEN round(round(sum(earned_points), 2) / round(sum(max_points), 2) * 100, 1) END
              AS DECIMAL(6,1)) AS company_pct
  FROM j GROUP BY 1, 2),
bench AS ({TOP_RATED_BENCHMARK_SQL})
SELECT mine.company_stir, mine.category_code, mine.company_pct, bench.avg_pct AS benchmark_pct,
       CAST(mine.company_pct - bench.avg_pct AS DECIMAL(7,1)) AS diff
FROM mine LEFT JOIN bench ON mine.category_code = bench.category_code
WHERE (SELECT count(*) FROM bench) > 0
"""

INDICATOR_GAPS_SQL = f"""
SELECT company_stir, criterion_code, rating_date, substr(indicator_name, 1, 80) AS indicator_name,
       raw_value, earned_points, max_points,
       CAST(max_points - coalesce(earned_points, 0) AS DECIMAL(7,2)) AS potential
FROM ({JOINED_RATINGS_SQL})
WHERE category_code = 'competitiveness' AND max_points > 0
"""

COMPARE_SUMMARY_SQL = """
SELECT canonical_name, stir, rating_letter, rating_score, total_wins, total_contract_value,
       avg_discount_pct, employee_count, specialist_count, region
FROM companies WHERE stir IN ({subjects})
ORDER BY total_wins DESC NULLS LAST, stir
"""

PEER_COMPARISON_SQL = """
WITH s AS (SELECT stir, row_number() OVER (ORDER BY total_wins DESC, stir) AS position
           FROM companies WHERE stir IN ({subjects}))
SELECT c.canonical_name, c.stir, c.rating_letter, c.rating_score, c.total_wins,
       CAST(round(c.total_contract_value, 0) AS BIGINT) AS total_contract_value, c.avg_discount_pct,
       c.employee_count, c.specialist_count, c.region, CAST(s.position AS INTEGER) AS position
FROM companies c JOIN s ON c.stir = s.stir ORDER BY position
"""

COMPARE_RATINGS_PIVOT_SQL = f"""
WITH j AS ({JOINED_RATINGS_SQL}),
per AS (
  SELECT j.company_stir, c.canonical_name AS company_name, j.category_name,
         round(sum(j.earned_points), 2) AS earned
  FROM j JOIN companies c ON j.company_stir = c.stir
  WHERE j.company_stir IN ({{subjects}}) GROUP BY 1, 2, 3)
SELECT category_name, company_name, CAST(arg_min(earned, company_stir) AS DECIMAL(10,2)) AS earned_points
FROM per WHERE earned IS NOT NULL GROUP BY 1, 2
"""

PEER_RATINGS_PIVOT_SQL = f"""
WITH j AS ({JOINED_RATINGS_SQL}),
per AS (
  SELECT j.company_stir, c.canonical_name AS company_name, j.category_name,
         round(sum(j.earned_points), 2) AS earned
  FROM j JOIN companies c ON j.company_stir = c.stir
  WHERE j.company_stir IN ({{subjects}}) GROUP BY 1, 2, 3)
SELECT category_name, company_name, CAST(sum(earned) AS DECIMAL(12,2)) AS earned_points
FROM per GROUP BY 1, 2 HAVING sum(earned) IS NOT NULL
"""

COMMON_CUSTOMERS_SQL = """
SELECT customer_name, count(DISTINCT provider_stir) AS providers, count(*) AS tenders,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results WHERE provider_stir IN ({subjects})
GROUP BY 1 HAVING count(DISTINCT provider_stir) > 1
ORDER BY tenders DESC, customer_name LIMIT 20
"""

COMPARE_MONTHLY_SQL = """
SELECT t.provider_stir, c.canonical_name, strftime(t.deal_date, '%Y-%m') AS month, count(*) AS tenders,
       CAST(sum(t.deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results t JOIN companies c ON t.provider_stir = c.stir
WHERE t.deal_date >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) AND t.provider_stir IN ({subjects})
GROUP BY 1, 2, 3 ORDER BY 3, 1
"""

RATING_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (company_stir, criterion_code, rating_date)
                  company_stir, criterion_code, rating_date, earned_points FROM company_ratings),
l AS (SELECT *, lag(rating_date) OVER w AS prev_rating_date, lag(earned_points) OVER w AS prev_earned
      FROM r WINDOW w AS (PARTITION BY company_stir, criterion_code ORDER BY rating_date))
SELECT company_stir, criterion_code, rating_date, prev_rating_date, prev_earned,
       earned_points AS earned, CAST(earned_points - prev_earned AS DECIMAL(7,2)) AS change
FROM l WHERE prev_rating_date IS NOT NULL
"""
