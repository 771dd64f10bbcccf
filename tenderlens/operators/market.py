"""Market aggregations over stored deals: totals, trends, regions, buyers.

Every function takes the deal table (and companies where needed) as a
DataFrame and returns a lazy DataFrame. Aggregates are plain ``groupBy.agg``
so Spark combines partial results map-side before the shuffle, which keeps a
hot key (one contractor or buyer with a large share of deals) cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.functions import measures as M
from tenderlens.functions.ranking import ordered_positions


def market_summary(deals: DataFrame) -> DataFrame:
    """All-time totals: tenders, distinct winners, whole volume and mean deal,
    mean discount, mean participants and the date range."""
    return deals.agg(
        F.count(F.lit(1)).alias("total_tenders"),
        F.count_distinct("provider_stir").alias("unique_winners"),
        M.whole(F.coalesce(F.sum("deal_cost"), F.lit(0))).alias("total_volume"),
        M.mean_whole("deal_cost").alias("avg_deal_size"),
        M.avg_discount().alias("avg_discount"),
        M.mean_of_ints_1dp("participants_count").alias("avg_participants"),
        F.min("deal_date").alias("earliest_date"),
        F.max("deal_date").alias("latest_date"),
    )


def market_summary_recent(deals: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """The all-time totals restricted to the recent window, without dates."""
    return market_summary(deals.where(M.recent(as_of, months))).drop("earliest_date", "latest_date")


def market_overview(deals: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Recent-window overview with exact decimal volume and an unrounded mean."""
    recent = deals.where(M.recent(as_of, months))
    return recent.agg(
        F.count(F.lit(1)).alias("total_tenders"),
        F.count_distinct("provider_stir").alias("unique_winners"),
        F.coalesce(M.exact_volume(), F.lit(0).cast("decimal(28,2)")).alias("total_volume"),
        F.coalesce(F.avg(F.col("deal_cost").cast("double")), F.lit(0.0)).alias("avg_contract"),
        M.avg_discount().alias("avg_discount"),
        M.mean_of_ints_1dp("participants_count").alias("avg_participants"),
    )


def _volume(whole: bool) -> F.Column:
    """Exact decimal volume, or rounded to whole units as reports show it."""
    return M.whole(F.sum("deal_cost")).alias("volume") if whole else M.exact_volume().alias("volume")


def monthly_trend(deals: DataFrame, as_of: dt.date, months: int = 12, whole: bool = False) -> DataFrame:
    """Tenders and volume per calendar month of the recent window (exact, or
    whole units with ``whole``)."""
    return (deals.where(M.recent(as_of, months))
            .groupBy(M.month().alias("month"))
            .agg(F.count(F.lit(1)).alias("tenders"), _volume(whole))
            .orderBy("month"))


def _label_region(col: str = "region") -> F.Column:
    return F.coalesce(F.col(col), F.lit(vocab.UNDEFINED_REGION))


def regional_distribution(deals: DataFrame, as_of: dt.date, months: int = 12,
                          whole: bool = False) -> DataFrame:
    """Per stored region (NULL labelled after grouping): tenders, volume, mean
    discount, largest (unrounded) volume first."""
    g = (deals.where(M.recent(as_of, months))
         .groupBy("region")
         .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("_exact"),
              M.avg_discount().alias("avg_discount")))
    volume = M.whole(F.col("_exact")) if whole else F.col("_exact")
    return (g.select(_label_region().alias("region"), "tenders", volume.alias("volume"), "avg_discount",
                     F.col("region").isNull().alias("_null"), "_exact")
            .orderBy(F.col("_exact").desc_nulls_last(), F.col("region").asc(), "_null")
            .drop("_null", "_exact"))


def region_monthly_trend(deals: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Tenders and volume per (region, month) over the recent window."""
    g = (deals.where(M.recent(as_of, months))
         .groupBy("region", M.month().alias("month"))
         .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume")))
    return (g.select(_label_region().alias("region"), "month", "tenders", "volume")
            .orderBy("region", "month"))


def top_customers(deals: DataFrame, as_of: dt.date, months: int = 12, limit: int = 10,
                  whole: bool = False) -> DataFrame:
    """The buyers with the largest recent volume (exact names); ranked by the
    unrounded volume also when ``whole`` rounds it for display."""
    top = (deals.where(M.recent(as_of, months))
           .groupBy("customer_name")
           .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume"),
                M.avg_discount().alias("avg_discount"))
           .orderBy(F.col("volume").desc_nulls_last(), F.col("customer_name").asc())
           .limit(limit))
    if whole:
        top = (top.select("customer_name", "tenders", M.whole(F.col("volume")).alias("_w"), "avg_discount",
                          F.col("volume").alias("_exact"))
               .orderBy(F.col("_exact").desc_nulls_last(), F.col("customer_name").asc())
               .drop("_exact").withColumnRenamed("_w", "volume"))
    return top


def region_top_customers(deals: DataFrame, as_of: dt.date, months: int = 12, limit: int = 10,
                         patterns: Iterable[str] = vocab.CAPITAL_PATTERNS, whole: bool = False) -> DataFrame:
    """``top_customers`` restricted to capital-region deals."""
    return top_customers(deals.where(M.in_capital("region", patterns)), as_of, months, limit, whole)


def recent_tenders(deals: DataFrame, companies: DataFrame, as_of: dt.date,
                   months: int = 12) -> DataFrame:
    """Recent deals with the winner's canonical name and rating letter."""
    c = companies.select(F.col("stir"), "canonical_name", "rating_letter")
    d = deals.where(M.recent(as_of, months))
    return (d.join(c, d["provider_stir"] == c["stir"], "left")
            .select("deal_id", "deal_date", "provider_stir", "provider_name", "canonical_name",
                    "rating_letter", "customer_name", "start_cost", "deal_cost",
                    M.stored_discount().alias("discount_pct"), "participants_count",
                    "deal_description", "region"))


def big_region_tenders(deals: DataFrame, companies: DataFrame, as_of: dt.date, months: int = 6,
                       min_cost: int = 500_000_000, limit: int = 15,
                       patterns: Iterable[str] = vocab.CAPITAL_PATTERNS) -> DataFrame:
    """The largest recent capital-region contracts above ``min_cost``."""
    top = (deals.where(M.recent(as_of, months) & M.in_capital("region", patterns)
                       & (F.col("deal_cost") > F.lit(min_cost)))
           .orderBy(F.col("deal_cost").desc(), F.col("deal_id").asc())
           .limit(limit))
    c = companies.select(F.col("stir"), F.col("rating_letter").alias("winner_rating_letter"))
    return (top.join(c, top["provider_stir"] == c["stir"], "left")
            .select("deal_id", "deal_date", "customer_name",
                    F.substring("deal_description", 1, 120).alias("description"),
                    M.whole(F.col("start_cost")).alias("start_cost"),
                    M.whole(F.col("deal_cost")).alias("deal_cost"),
                    "provider_name", "winner_rating_letter", "participants_count",
                    F.col("deal_cost").alias("_cost"))
            .orderBy(F.col("_cost").desc(), F.col("deal_id").asc())
            .drop("_cost"))


def rating_distribution(companies: DataFrame) -> DataFrame:
    """Companies per rating letter with mean, min and max score."""
    g = (companies.where(F.col("rating_letter").isNotNull())
         .groupBy("rating_letter")
         .agg(F.count(F.lit(1)).alias("companies"),
              F.avg("rating_score").alias("_mean"),
              F.min("rating_score").alias("min_score"),
              F.max("rating_score").alias("max_score")))
    return (g.orderBy(F.col("_mean").desc_nulls_last(), F.col("rating_letter").asc())
            .select("rating_letter", "companies",
                    F.round("_mean", 2).cast("decimal(8,2)").alias("avg_score"),
                    "min_score", "max_score"))


def rating_participation(companies: DataFrame,
                         letters: Iterable[str] = vocab.MIDDLE_LETTERS) -> DataFrame:
    """For the given letters: companies holding it and those with wins."""
    return (companies.where(F.col("rating_letter").isin(list(letters)))
            .groupBy("rating_letter")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count_if(F.col("total_wins") > 0).alias("with_wins"),
                 F.min("rating_score").alias("_min"))
            .orderBy(F.col("_min").desc_nulls_last(), F.col("rating_letter").asc())
            .drop("_min"))


def monthly_trend_yoy(deals: DataFrame) -> DataFrame:
    """All-time monthly tenders and volume next to the same month a year before."""
    m = (deals.where(F.col("deal_date").isNotNull())
         .groupBy(F.trunc("deal_date", "month").alias("_m"))
         .agg(F.count(F.lit(1)).alias("tenders"), M.exact_volume().alias("volume")))
    prev = m.select(F.add_months("_m", 12).alias("_m"), F.col("volume").alias("prev_year_volume"))
    out = m.join(prev, "_m", "left")
    growth = F.when(F.col("prev_year_volume") != 0,
                    (F.col("volume") - F.col("prev_year_volume")).cast("double")
                    / F.col("prev_year_volume").cast("double") * 100)
    return (out.select(F.date_format("_m", "yyyy-MM").alias("month"), "tenders", "volume",
                       "prev_year_volume", growth.alias("growth_pct"))
            .orderBy("month"))


def discount_by_competition(deals: DataFrame) -> DataFrame:
    """Mean winning discount, tenders and volume per bidder count."""
    return (deals.groupBy("participants_count")
            .agg(F.count(F.lit(1)).alias("tenders"), M.avg_discount().alias("avg_discount"),
                 M.exact_volume().alias("volume"))
            .orderBy(F.col("participants_count").asc_nulls_first()))


def customer_concentration(deals: DataFrame) -> DataFrame:
    """Per buyer: deals, distinct providers, main provider and its share."""
    pairs = (deals.where(F.col("provider_stir").isNotNull())
             .groupBy("customer_name", "provider_stir")
             .agg(F.count(F.lit(1)).alias("_n")))
    # The main provider: most deals, ties by the smallest STIR. min_by over a
    # (-count, stir) struct picks it in one aggregate, no per-buyer sort.
    return (pairs.groupBy("customer_name")
            .agg(F.sum("_n").alias("tenders"),
                 F.count(F.lit(1)).alias("providers"),
                 F.min(F.struct((-F.col("_n")).alias("k"), F.col("provider_stir").alias("s")))
                 .alias("_top"))
            .select("customer_name", "tenders", "providers",
                    F.col("_top.s").alias("top_provider_stir"),
                    (-F.col("_top.k") / F.col("tenders")).cast("double").alias("top_share")))


def provider_market_share(deals: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Each provider's share of recent volume with its position and the running
    share of all providers at or before it."""
    recent = deals.where(M.recent(as_of, months))
    total = recent.agg(F.sum("deal_cost").alias("_total"))
    per = (recent.where(F.col("provider_stir").isNotNull())
           .groupBy("provider_stir").agg(M.exact_volume().alias("volume")))
    ranked = ordered_positions(per, "volume", "provider_stir", "position", running=["volume"])
    share = F.when(F.col("_total") != 0,
                   F.col("volume").cast("double") / F.col("_total").cast("double") * 100)
    cum = F.when(F.col("_total") != 0,
                 F.col("volume_running").cast("double") / F.col("_total").cast("double") * 100)
    return (ranked.crossJoin(F.broadcast(total))
            .select("provider_stir", "position", "volume", share.alias("share_pct"),
                    cum.alias("cumulative_pct"))
            .orderBy("position"))


def top_companies_by_region(deals: DataFrame, as_of: dt.date, months: int = 12,
                            limit: int = 10) -> DataFrame:
    """For every region, the providers with the most recent wins there."""
    g = (deals.where(M.recent(as_of, months) & F.col("region").isNotNull()
                     & F.col("provider_stir").isNotNull())
         .groupBy("region", "provider_stir")
         .agg(F.count(F.lit(1)).alias("wins"), M.exact_volume().alias("volume")))
    w = Window.partitionBy("region").orderBy(F.col("wins").desc(), F.col("volume").desc(),
                                             F.col("provider_stir").asc())
    return (g.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= limit)
            .select("region", F.col("position").cast("int"), "provider_stir", "wins", "volume")
            .orderBy("region", "position"))


def single_bidder_share(deals: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Competition per region over the recent window: tenders, tenders won by
    the only bidder, their share in percent, and the mean discount of
    single-bidder and of contested tenders (two or more bidders). Deals with
    unknown bidder counts count in ``tenders`` only."""
    single = F.col("participants_count") == 1
    contested = F.col("participants_count") >= 2
    g = (deals.where(M.recent(as_of, months))
         .groupBy("region")
         .agg(F.count(F.lit(1)).alias("tenders"),
              F.count_if(single).alias("single_bidder"),
              F.round(F.avg(F.when(single, M.discount())), 2).try_cast("decimal(7,2)")
              .alias("avg_discount_single"),
              F.round(F.avg(F.when(contested, M.discount())), 2).try_cast("decimal(7,2)")
              .alias("avg_discount_contested")))
    return (g.select(_label_region().alias("region"), "tenders", "single_bidder",
                     (F.col("single_bidder") * 100.0 / F.col("tenders")).alias("single_bidder_pct"),
                     "avg_discount_single", "avg_discount_contested")
            .orderBy(F.col("single_bidder_pct").desc(), F.col("region").asc()))


def region_coverage(deals: DataFrame) -> DataFrame:
    """How many deals have a region and how many lack one."""
    return (deals.agg(F.count(F.lit(1)).alias("total_deals"),
                      F.count("region").alias("with_region"))
            .select("total_deals", "with_region",
                    (F.col("total_deals") - F.col("with_region")).alias("without_region"),
                    F.when(F.col("total_deals") > 0,
                           F.col("with_region") * 100.0 / F.col("total_deals"))
                    .otherwise(F.lit(0.0)).alias("filled_pct")))


def amount_label(col: str) -> F.Column:
    """Human label for an amount in so'm: trillions to 2 places, billions to 1,
    millions to 0, else whole; thousands separated by ','; a dash for NULL."""
    v = F.col(col).cast("decimal(38,2)")
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit("—"))
            .when(a >= F.lit(10 ** 12), F.concat(F.format_number(v / F.lit(10 ** 12), 2), F.lit(" трлн UZS")))
            .when(a >= F.lit(10 ** 9), F.concat(F.format_number(v / F.lit(10 ** 9), 1), F.lit(" млрд UZS")))
            .when(a >= F.lit(10 ** 6), F.concat(F.format_number(v / F.lit(10 ** 6), 0), F.lit(" млн UZS")))
            .otherwise(F.concat(F.format_number(v, 0), F.lit(" UZS"))))


def market_kpis(deals: DataFrame, companies: DataFrame, as_of: dt.date, months: int = 12,
                share: float = 0.01) -> DataFrame:
    """Headline figures of the report in one row, with amount labels."""
    all_time = deals.agg(M.whole(F.coalesce(F.sum("deal_cost"), F.lit(0))).alias("total_volume_all"))
    rec = market_summary_recent(deals, as_of, months).select(
        F.col("total_tenders").alias("tenders_recent"),
        F.col("unique_winners").alias("unique_winners_recent"),
        F.col("total_volume").alias("total_volume_recent"),
        F.col("avg_deal_size").alias("avg_deal_size_recent"),
        F.col("avg_discount").alias("avg_discount_recent"),
        F.col("avg_participants").alias("avg_participants_recent"))
    letters = companies.agg(F.count_distinct("rating_letter").alias("rating_letters"))
    row = all_time.crossJoin(rec).crossJoin(letters)
    share_col = (F.col("total_volume_recent").cast("decimal(38,6)")
                 * F.lit(share).cast("decimal(20,10)"))
    return row.select(
        "total_volume_all", "tenders_recent", "unique_winners_recent", "total_volume_recent",
        "avg_deal_size_recent", "avg_discount_recent", "avg_participants_recent", "rating_letters",
        F.when(share_col >= 0, F.floor(share_col)).otherwise(F.ceil(share_col)).cast("long")
        .alias("share_of_recent"),
        amount_label("total_volume_all").alias("total_volume_all_label"),
        amount_label("total_volume_recent").alias("total_volume_recent_label"),
        amount_label("avg_deal_size_recent").alias("avg_deal_size_recent_label"),
    )


# Reference SQL (DuckDB dialect) of what the queries above return, over the
# stored tables registered as views by name. ``{as_of}`` is an ISO date.

RECENT_SQL = "deal_date >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE)"
RECENT6_SQL = "deal_date >= CAST(DATE '{as_of}' - INTERVAL 6 MONTH AS DATE)"
DISC_SQL = "CASE WHEN start_cost > 0 THEN (start_cost - deal_cost) / start_cost * 100 END"
AVG_DISC_SQL = f"CAST(round(avg({DISC_SQL}), 2) AS DECIMAL(7,2))"
AVG_PARTICIPANTS_SQL = ("CASE WHEN count(participants_count) > 0 THEN CAST(((20 * sum(participants_count) "
                        "+ count(participants_count)) // (2 * count(participants_count))) AS DECIMAL(38,0)) "
                        "/ 10 END::DECIMAL(6,1)")
CAPITAL_SQL = ("(lower(region) LIKE '%toshkent%' OR lower(region) LIKE '%тошкент%' "
               "OR lower(region) LIKE '%ташкент%')")

MARKET_SUMMARY_SQL = f"""
SELECT count(*) AS total_tenders,
       count(DISTINCT provider_stir) AS unique_winners,
       CAST(round(coalesce(sum(deal_cost), 0), 0) AS BIGINT) AS total_volume,
       CAST(round(avg(deal_cost), 0) AS BIGINT) AS avg_deal_size,
       {AVG_DISC_SQL} AS avg_discount,
       {AVG_PARTICIPANTS_SQL} AS avg_participants,
       min(deal_date) AS earliest_date, max(deal_date) AS latest_date
FROM tender_results
"""

MARKET_SUMMARY_RECENT_SQL = f"""
SELECT count(*) AS total_tenders,
       count(DISTINCT provider_stir) AS unique_winners,
       CAST(round(coalesce(sum(deal_cost), 0), 0) AS BIGINT) AS total_volume,
       CAST(round(avg(deal_cost), 0) AS BIGINT) AS avg_deal_size,
       {AVG_DISC_SQL} AS avg_discount,
       {AVG_PARTICIPANTS_SQL} AS avg_participants
FROM tender_results WHERE {RECENT_SQL}
"""

MARKET_OVERVIEW_SQL = f"""
SELECT count(*) AS total_tenders,
       count(DISTINCT provider_stir) AS unique_winners,
       CAST(coalesce(sum(deal_cost), 0) AS DECIMAL(28,2)) AS total_volume,
       coalesce(avg(CAST(deal_cost AS DOUBLE)), 0.0) AS avg_contract,
       {AVG_DISC_SQL} AS avg_discount,
       {AVG_PARTICIPANTS_SQL} AS avg_participants
FROM tender_results WHERE {RECENT_SQL}
"""

MONTHLY_TREND_SQL = f"""
SELECT strftime(deal_date, '%Y-%m') AS month, count(*) AS tenders,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results WHERE {RECENT_SQL}
GROUP BY 1 ORDER BY 1
"""

REGIONAL_DISTRIBUTION_SQL = f"""
SELECT coalesce(region, 'Не определён') AS region, count(*) AS tenders,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume, {AVG_DISC_SQL} AS avg_discount
FROM tender_results WHERE {RECENT_SQL}
GROUP BY tender_results.region
ORDER BY volume DESC NULLS LAST, tender_results.region ASC NULLS FIRST
"""

REGION_MONTHLY_TREND_SQL = f"""
SELECT coalesce(region, 'Не определён') AS region, strftime(deal_date, '%Y-%m') AS month,
       count(*) AS tenders, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results WHERE {RECENT_SQL}
GROUP BY tender_results.region, 2
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, count(*) AS tenders, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume,
       {AVG_DISC_SQL} AS avg_discount
FROM tender_results WHERE {RECENT_SQL}
GROUP BY customer_name ORDER BY volume DESC NULLS LAST, customer_name ASC LIMIT 10
"""

REGION_TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, count(*) AS tenders, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume,
       {AVG_DISC_SQL} AS avg_discount
FROM tender_results WHERE {RECENT_SQL} AND {CAPITAL_SQL}
GROUP BY customer_name ORDER BY volume DESC NULLS LAST, customer_name ASC LIMIT 10
"""

RECENT_TENDERS_SQL = f"""
SELECT t.deal_id, t.deal_date, t.provider_stir, t.provider_name, c.canonical_name, c.rating_letter,
       t.customer_name, t.start_cost, t.deal_cost,
       CAST(CASE WHEN t.start_cost > 0
                 THEN round((t.start_cost - t.deal_cost) / t.start_cost * 100, 2) ELSE 0 END
            AS DECIMAL(5,2)) AS discount_pct,
       t.participants_count, t.deal_description, t.region
FROM tender_results t LEFT JOIN companies c ON t.provider_stir = c.stir
WHERE {RECENT_SQL}
"""

BIG_REGION_TENDERS_SQL = f"""
SELECT t.deal_id, t.deal_date, t.customer_name, substr(t.deal_description, 1, 120) AS description,
       CAST(round(t.start_cost, 0) AS BIGINT) AS start_cost, CAST(round(t.deal_cost, 0) AS BIGINT) AS deal_cost,
       t.provider_name, c.rating_letter AS winner_rating_letter, t.participants_count
FROM tender_results t LEFT JOIN companies c ON t.provider_stir = c.stir
WHERE {RECENT6_SQL} AND {CAPITAL_SQL.replace('(region)', '(t.region)')} AND t.deal_cost > 500000000
ORDER BY t.deal_cost DESC, t.deal_id ASC LIMIT 15
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating_letter, count(*) AS companies,
       CAST(round(avg(rating_score), 2) AS DECIMAL(8,2)) AS avg_score,
       min(rating_score) AS min_score, max(rating_score) AS max_score
FROM companies WHERE rating_letter IS NOT NULL
GROUP BY rating_letter ORDER BY avg(rating_score) DESC NULLS LAST, rating_letter
"""

RATING_PARTICIPATION_SQL = """
SELECT rating_letter, count(*) AS companies, count(*) FILTER (WHERE total_wins > 0) AS with_wins
FROM companies WHERE rating_letter IN ('A', 'BBB', 'BB', 'B', 'CCC', 'CC')
GROUP BY rating_letter ORDER BY min(rating_score) DESC NULLS LAST, rating_letter
"""

MONTHLY_TREND_YOY_SQL = """
WITH m AS (
  SELECT date_trunc('month', deal_date) AS m, count(*) AS tenders,
         CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
  FROM tender_results WHERE deal_date IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, a.tenders, a.volume, b.volume AS prev_year_volume,
       CASE WHEN b.volume <> 0 THEN (CAST(a.volume AS DOUBLE) - CAST(b.volume AS DOUBLE))
                                    / CAST(b.volume AS DOUBLE) * 100 END AS growth_pct
FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 12 MONTH
ORDER BY 1
"""

DISCOUNT_BY_COMPETITION_SQL = f"""
SELECT participants_count, count(*) AS tenders, {AVG_DISC_SQL} AS avg_discount,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
FROM tender_results GROUP BY participants_count ORDER BY participants_count NULLS FIRST
"""

CUSTOMER_CONCENTRATION_SQL = """
WITH p AS (
  SELECT customer_name, provider_stir, count(*) AS n FROM tender_results
  WHERE provider_stir IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY n DESC, provider_stir) AS rn,
         sum(n) OVER (PARTITION BY customer_name) AS tenders,
         count(*) OVER (PARTITION BY customer_name) AS providers
  FROM p)
SELECT customer_name, tenders, providers, provider_stir AS top_provider_stir,
       CAST(n AS DOUBLE) / tenders AS top_share
FROM r WHERE rn = 1
"""

PROVIDER_MARKET_SHARE_SQL = f"""
WITH d AS (SELECT * FROM tender_results WHERE {RECENT_SQL}),
tot AS (SELECT sum(deal_cost) AS total FROM d),
p AS (SELECT provider_stir, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume FROM d
      WHERE provider_stir IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY volume DESC, provider_stir) AS position,
             sum(volume) OVER (ORDER BY volume DESC, provider_stir
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM p)
SELECT provider_stir, CAST(position AS INTEGER) AS position, volume,
       CASE WHEN total <> 0 THEN CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS share_pct,
       CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS cumulative_pct
FROM r, tot ORDER BY position
"""

TOP_COMPANIES_BY_REGION_SQL = f"""
WITH g AS (
  SELECT region, provider_stir, count(*) AS wins, CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume
  FROM tender_results
  WHERE {RECENT_SQL} AND region IS NOT NULL AND provider_stir IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY wins DESC, volume DESC, provider_stir)
              AS position FROM g)
SELECT region, CAST(position AS INTEGER) AS position, provider_stir, wins, volume
FROM r WHERE position <= 10 ORDER BY region, position
"""

SINGLE_BIDDER_SHARE_SQL = f"""
SELECT coalesce(region, 'Не определён') AS region, count(*) AS tenders,
       count(*) FILTER (WHERE participants_count = 1) AS single_bidder,
       count(*) FILTER (WHERE participants_count = 1) * 100.0 / count(*) AS single_bidder_pct,
       CAST(round(avg(CASE WHEN participants_count = 1 THEN {DISC_SQL} END), 2) AS DECIMAL(7,2))
         AS avg_discount_single,
       CAST(round(avg(CASE WHEN participants_count >= 2 THEN {DISC_SQL} END), 2) AS DECIMAL(7,2))
         AS avg_discount_contested
FROM tender_results WHERE {RECENT_SQL}
GROUP BY tender_results.region
"""

REGION_COVERAGE_SQL = """
SELECT count(*) AS total_deals, count(region) AS with_region, count(*) - count(region) AS without_region,
       CASE WHEN count(*) > 0 THEN count(region) * 100.0 / count(*) ELSE 0.0 END AS filled_pct
FROM tender_results
"""
