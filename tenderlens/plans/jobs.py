"""Packaged jobs: each reads a store folder and runs one operator with the
default parameters. Every job has the signature ``job(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import (approx, bidding, comparables, competition, cube, enrich, entities, graph, market, merge, models, profile,
                                  rankings, registry, search, trends)
from tenderlens.plans import ingest, pipeline, report
from tenderlens.streaming import bid_stream, deal_stream
from tenderlens.plans.params import AS_OF, SEARCH_TERM, report_subjects
from tenderlens.sources.tables import DEAL_BIDS, Store, save_table


# Market aggregations -------------------------------------------------------

def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_summary(Store(spark, folder).tender_results)


def market_summary_recent(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_summary_recent(Store(spark, folder).tender_results, AS_OF)


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_overview(Store(spark, folder).tender_results, AS_OF)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_trend(Store(spark, folder).tender_results, AS_OF)


def regional_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return market.regional_distribution(Store(spark, folder).tender_results, AS_OF)


def region_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return market.region_monthly_trend(Store(spark, folder).tender_results, AS_OF)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_customers(Store(spark, folder).tender_results, AS_OF)


def region_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return market.region_top_customers(Store(spark, folder).tender_results, AS_OF)


def recent_tenders(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return market.recent_tenders(s.tender_results, s.companies, AS_OF)


def big_region_tenders(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return market.big_region_tenders(s.tender_results, s.companies, AS_OF)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return market.rating_distribution(Store(spark, folder).companies)


def rating_participation(spark: SparkSession, folder: str) -> DataFrame:
    return market.rating_participation(Store(spark, folder).companies)


def monthly_trend_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_trend_yoy(Store(spark, folder).tender_results)


def discount_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    return market.discount_by_competition(Store(spark, folder).tender_results)


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return market.customer_concentration(Store(spark, folder).tender_results)


def provider_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return market.provider_market_share(Store(spark, folder).tender_results, AS_OF)


def top_companies_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_companies_by_region(Store(spark, folder).tender_results, AS_OF)


def single_bidder_share(spark: SparkSession, folder: str) -> DataFrame:
    return market.single_bidder_share(Store(spark, folder).tender_results, AS_OF)


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return market.region_coverage(Store(spark, folder).tender_results)


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return market.market_kpis(s.tender_results, s.companies, AS_OF)


# Rankings and checks -------------------------------------------------------

def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_companies(Store(spark, folder).companies)


def company_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.company_leaderboard(Store(spark, folder).companies)


def company_position(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return rankings.company_position(c, report_subjects(c, 1)[0])


def rating_percentile(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return rankings.rating_percentile(c, report_subjects(c, 1)[0])


def region_competitors(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return rankings.region_competitors(s.tender_results, s.companies)


def search_companies(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.search_companies(Store(spark, folder).companies, SEARCH_TERM)


def company_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.company_type_distribution(Store(spark, folder).companies)


def unclassified_winners(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.unclassified_winners(Store(spark, folder).companies)


def top_non_contractors(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_non_contractors(Store(spark, folder).companies)


def high_impact_non_contractors(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.high_impact_non_contractors(Store(spark, folder).companies)


def select_detail_backlog(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return rankings.select_detail_backlog(s.companies, s.company_ratings)


def next_grade_gap(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return rankings.next_grade_gap(c, report_subjects(c))


# Profiles and comparisons --------------------------------------------------

def _rating_tables(spark: SparkSession, folder: str):
    s = Store(spark, folder)
    return s.company_ratings, s.rating_criteria, s.rating_categories


def company_card(spark: SparkSession, folder: str) -> DataFrame:
    return profile.company_card(Store(spark, folder).companies)


def company_top_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.company_top_contracts(Store(spark, folder).tender_results)


def company_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return profile.company_monthly_activity(Store(spark, folder).tender_results, AS_OF)


def company_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.company_top_customers(Store(spark, folder).tender_results)


def rating_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_breakdown(*_rating_tables(spark, folder))


def rating_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_indicators(*_rating_tables(spark, folder))


def top_rated_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_rated_benchmark(*_rating_tables(spark, folder), Store(spark, folder).companies)


def benchmark_gap(spark: SparkSession, folder: str) -> DataFrame:
    return profile.benchmark_gap(*_rating_tables(spark, folder), Store(spark, folder).companies)


def indicator_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return profile.indicator_gaps(*_rating_tables(spark, folder))


def compare_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return profile.compare_summary(c, report_subjects(c))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    focal, *peers = report_subjects(c)
    return profile.peer_comparison(c, focal, peers)


def compare_ratings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return profile.compare_ratings_pivot(*_rating_tables(spark, folder), c, report_subjects(c))


def peer_ratings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    c = Store(spark, folder).companies
    return profile.peer_ratings_pivot(*_rating_tables(spark, folder), c, report_subjects(c))


def common_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return profile.common_customers(s.tender_results, report_subjects(s.companies))


def compare_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return profile.compare_monthly(s.tender_results, s.companies, report_subjects(s.companies), AS_OF)


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return profile.company_profiles(s.companies, s.tender_results, *_rating_tables(spark, folder), AS_OF)


# Bids and buyers -----------------------------------------------------------

def provider_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return bidding.provider_win_rate(s.deal_bids, s.tender_results)


def co_bidding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return bidding.co_bidding_pairs(s.deal_bids, s.tender_results)


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    return entities.customer_directory(Store(spark, folder).tender_results)


# Feed loads ----------------------------------------------------------------

def _deal_load(spark: SparkSession, folder: str, staging: str | None = None):
    s = Store(spark, folder)
    return ingest.deal_load(s.deal_pages, s.tender_results, s.companies, staging=staging)


def _store_deal_load(spark: SparkSession, folder: str) -> Store:
    """A new store under the shared folder, with the landed deals loaded."""
    s, loaded = Store(spark, folder), Store(spark, deal_stream.stream_state_folder(spark, "deal-load"))
    ingest.store_deal_load(s.deal_pages, s.tender_results, s.companies, s.scrape_logs, loaded.folder)
    return loaded


def ingest_deal_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _store_deal_load(spark, folder).tender_results.select(*ingest.DEAL_OUTPUT)


def deal_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.deal_rejects(_deal_load(spark, folder))


def deal_feed_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _deal_load(spark, folder, deal_stream.stream_state_folder(spark, "deal-companies")).companies.select(
        "stir", "canonical_name", "raw_names", "region", "source")


def ingest_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _store_deal_load(spark, folder).run_stats


def discover_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.discover_feeds(Store(spark, folder).deal_pages)


def deal_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.deal_redelivery_audit(Store(spark, folder).deal_pages)


def ingest_listing_feed(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = deal_stream.stream_state_folder(spark, "listing-load")
    return ingest.store_listing_load(s.listing_pages, s.companies, s.scrape_logs, out).select(
        "stir", "canonical_name", "raw_names", "region", "rating_letter", "rating_score", "source")


def registry_letter_history(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_letter_history(Store(spark, folder).listing_pages)


def _detail_load(spark: SparkSession, folder: str):
    s = Store(spark, folder)
    return ingest.detail_load(s.detail_docs, s.company_ratings, s.rating_criteria, s.companies)


def ingest_detail_feed(spark: SparkSession, folder: str) -> DataFrame:
    s, out = Store(spark, folder), deal_stream.stream_state_folder(spark, "detail-load")
    return ingest.store_detail_load(s.detail_docs, s.company_ratings, s.rating_criteria, s.companies, s.scrape_logs, out).select(
        "company_stir", "criterion_code", "rating_date", "raw_value", "earned_points", "max_points")


def build_rating_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return _detail_load(spark, folder).criteria


def rating_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _detail_load(spark, folder).snapshots


def update_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return _detail_load(spark, folder).companies.select("stir", "employee_count", "specialist_count")


def seed_rating_categories(spark: SparkSession, folder: str) -> DataFrame:
    return merge.seed_rating_categories(Store(spark, folder).rating_categories)


# Enrichment, quality and entities ------------------------------------------

def enrich_companies(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = deal_stream.stream_state_folder(spark, "enrichment")
    e = pipeline.store_enrichment(s.companies, s.tender_results, AS_OF, out, f"{out}/staging")
    return e.select("stir", "company_type", "region", "total_wins", "total_contract_value",
                              "avg_discount_pct", "first_tender_date", "last_tender_date",
                              "active_regions", "source")


def enrich_tender_regions(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = deal_stream.stream_state_folder(spark, "regions")
    filled = save_table(enrich.enrich_tender_regions(s.tender_results, s.companies).drop("region_step"), out, "tender_results")
    save_table(market.region_coverage(filled), out, "region_coverage")
    return filled.select("deal_id", "region")


def conform_tables(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    names = ("tender_results", "companies", "company_ratings", "rating_criteria", "rating_categories")
    return pipeline.store_conformed({n: s.table(n) for n in names}, deal_stream.stream_state_folder(spark, "conformed"))


def resolve_missing_providers(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return entities.resolve_missing_providers(s.tender_results, s.companies)


def alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.alias_clusters(Store(spark, folder).companies)


def market_segments(spark: SparkSession, folder: str) -> DataFrame:
    return graph.market_segments(Store(spark, folder).tender_results)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(Store(spark, folder).tender_results)


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cost_quantiles(Store(spark, folder).tender_results)


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_customers(Store(spark, folder).tender_results)


# Searches, benchmarks and the cube -------------------------------------------

def similar_company_search(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return search.similar_company_search(s.saved_searches, s.companies)


def deal_text_search(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return search.deal_text_search(s.saved_searches, s.tender_results)


def bidder_rating_at_bid(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return registry.bidder_rating_at_bid(s.deal_bids, s.registry_decisions)


def comparable_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return comparables.comparable_contracts(Store(spark, folder).tender_results)


def company_distance(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return competition.company_distance(s.deal_bids, report_subjects(s.companies, 1)[0])


def match_notice_buyers(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return entities.match_notice_buyers(s.deal_notices, s.tender_results)


def tender_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return competition.tender_risk_report(s.tender_results, s.deal_bids)


def discount_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return competition.discount_level_shifts(Store(spark, folder).tender_results)


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sum up all deals but those of the last day loaded, add that day, and build the
    cube from what is stored."""
    deals, out = Store(spark, folder).tender_results, deal_stream.stream_state_folder(spark, "market-cube")
    last = F.lit(deals.agg(F.max(F.to_date("scraped_at"))).first()[0]).cast("date")
    newest = F.coalesce(F.to_date("scraped_at") == last, F.lit(False))
    cube.store_summaries(deals.where(~newest), out, "earlier")
    cube.store_summaries(deals.where(newest), out, "last-day")
    return cube.market_cube(spark.read.parquet(out))


# Streaming -----------------------------------------------------------------

def _streamed_deals(spark: SparkSession, folder: str) -> DataFrame:
    """The deal table after streaming the store's landed deal pages."""
    s, out = Store(spark, folder), deal_stream.stream_state_folder(spark, "deal-stream")
    pages = f"{folder}/deal_pages[.]parquet"  # a pattern matches one file as well as a folder of them
    deal_stream.start_deal_stream(spark, pages, f"{out}/state", f"{out}/checkpoint", s.tender_results).awaitTermination()
    return deal_stream.current_deals(spark, f"{out}/state", s.tender_results)


def incremental_deal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_deals(spark, folder).select(*ingest.DEAL_OUTPUT)


def streaming_provider_wins(spark: SparkSession, folder: str) -> DataFrame:
    return deal_stream.provider_wins(_streamed_deals(spark, folder))


def streaming_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return deal_stream.monthly_volume(_streamed_deals(spark, folder))


def _streamed_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The store's published bids, landed by a stream."""
    out = deal_stream.stream_state_folder(spark, "bid-stream")
    bid_stream.start_bid_stream(spark, f"{folder}/deal_bids[.]parquet", f"{out}/bids", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(DEAL_BIDS).parquet(f"{out}/bids")


def bid_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of bids that came at most 24 hours apart."""
    return bid_stream.bid_bursts(_streamed_bids(spark, folder))


def quiet_deals(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for each deal that drew no bid for a week."""
    return bid_stream.quiet_deals(_streamed_bids(spark, folder))


# Report --------------------------------------------------------------------

def _report_tables(spark: SparkSession, folder: str):
    s = Store(spark, folder)
    companies = s.companies
    focal, *peers = report_subjects(companies)
    return report.build_report(s.tender_results, companies, s.company_ratings, s.rating_criteria,
                               s.rating_categories, focal, peers, AS_OF)


def build_market_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.manifest(_report_tables(spark, folder))


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    out = deal_stream.stream_state_folder(spark, "report")
    return report.write_report(_report_tables(spark, folder), out, "parquet")


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return report.comparison_report(s.tender_results, s.companies, *_rating_tables(spark, folder), report_subjects(s.companies),
                                    AS_OF, deal_stream.stream_state_folder(spark, "comparison"))


def run_all(spark: SparkSession, folder: str) -> DataFrame:
    target = deal_stream.stream_state_folder(spark, "run")
    return pipeline.run_all(spark, folder, target, AS_OF)


def flag_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    companies = s.companies
    focal = report_subjects(companies, 1)[0]
    ratings = s.company_ratings, s.rating_criteria, s.rating_categories, companies
    rows = profile.benchmark_gap(*ratings).unionByName(profile.indicator_gaps(*ratings[:3]), allowMissingColumns=True)
    info = companies.select(F.col("stir").alias("company_stir"), "rating_letter", "region")
    return report.flag_report_rows(rows.join(info, "company_stir", "left"), focal)


# Models and trends ---------------------------------------------------------

def predict_deal_region(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return models.predict_deal_region(s.tender_results, s.companies)


def predict_company_type(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    e = enrich.enrich(s.companies, s.tender_results, AS_OF)
    return models.predict_company_type(e.companies, e.deals)


def forecast_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trends.forecast_monthly_volume(Store(spark, folder).tender_results)


def deal_cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return trends.deal_cost_anomalies(Store(spark, folder).tender_results)


def rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_changes(Store(spark, folder).company_ratings)


# Reference SQL ---------------------------------------------------------------

def reference_sql() -> dict[str, str]:
    """DuckDB SQL of what the packaged jobs return, with their default
    parameters, over the stored tables registered as views by name."""
    from tenderlens.operators.market import (
        BIG_REGION_TENDERS_SQL, CUSTOMER_CONCENTRATION_SQL, DISCOUNT_BY_COMPETITION_SQL,
        MARKET_OVERVIEW_SQL, MARKET_SUMMARY_RECENT_SQL, MARKET_SUMMARY_SQL, MONTHLY_TREND_SQL,
        MONTHLY_TREND_YOY_SQL, PROVIDER_MARKET_SHARE_SQL, RATING_DISTRIBUTION_SQL,
        RATING_PARTICIPATION_SQL, RECENT_TENDERS_SQL, REGION_COVERAGE_SQL, REGION_MONTHLY_TREND_SQL,
        SINGLE_BIDDER_SHARE_SQL,
        REGION_TOP_CUSTOMERS_SQL, REGIONAL_DISTRIBUTION_SQL, TOP_COMPANIES_BY_REGION_SQL,
        TOP_CUSTOMERS_SQL)
    from tenderlens.operators.profile import (
        BENCHMARK_GAP_SQL, COMMON_CUSTOMERS_SQL, COMPANY_CARD_SQL, COMPANY_MONTHLY_ACTIVITY_SQL,
        COMPANY_TOP_CONTRACTS_SQL, COMPANY_TOP_CUSTOMERS_SQL, COMPARE_MONTHLY_SQL,
        COMPARE_RATINGS_PIVOT_SQL, COMPARE_SUMMARY_SQL, INDICATOR_GAPS_SQL, PEER_COMPARISON_SQL,
        PEER_RATINGS_PIVOT_SQL, RATING_BREAKDOWN_SQL, RATING_CHANGES_SQL, RATING_INDICATORS_SQL,
        TOP_RATED_BENCHMARK_SQL)
    from tenderlens.operators.rankings import (
        COMPANY_LEADERBOARD_SQL, COMPANY_POSITION_SQL, COMPANY_TYPE_DISTRIBUTION_SQL,
        HIGH_IMPACT_NON_CONTRACTORS_SQL, NEXT_GRADE_GAP_SQL, RATING_PERCENTILE_SQL,
        REGION_COMPETITORS_SQL, SEARCH_COMPANIES_SQL, SELECT_DETAIL_BACKLOG_SQL, SUBJECTS_SQL,
        TOP_COMPANIES_SQL, TOP_NON_CONTRACTORS_SQL, UNCLASSIFIED_WINNERS_SQL)

    from tenderlens.operators.bidding import CO_BIDDING_PAIRS_SQL, PROVIDER_WIN_RATE_SQL
    from tenderlens.operators.enrich import ENRICH_COMPANIES_SQL, ENRICH_TENDER_REGIONS_SQL
    from tenderlens.operators.entities import CUSTOMER_DIRECTORY_SQL
    from tenderlens.operators.comparables import COMPARABLE_CONTRACTS_SQL
    from tenderlens.operators.registry import BIDDER_RATING_AT_BID_SQL
    from tenderlens.operators.search import DEAL_TEXT_SEARCH_SQL

    subjects = SUBJECTS_SQL.replace("{n}", "3")
    as_of = AS_OF.isoformat()
    sqls = {
        "market_summary": MARKET_SUMMARY_SQL,
        "market_summary_recent": MARKET_SUMMARY_RECENT_SQL,
        "market_overview": MARKET_OVERVIEW_SQL,
        "monthly_trend": MONTHLY_TREND_SQL,
        "regional_distribution": REGIONAL_DISTRIBUTION_SQL,
        "region_monthly_trend": REGION_MONTHLY_TREND_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "region_top_customers": REGION_TOP_CUSTOMERS_SQL,
        "recent_tenders": RECENT_TENDERS_SQL,
        "big_region_tenders": BIG_REGION_TENDERS_SQL,
        "rating_distribution": RATING_DISTRIBUTION_SQL,
        "rating_participation": RATING_PARTICIPATION_SQL,
        "monthly_trend_yoy": MONTHLY_TREND_YOY_SQL,
        "discount_by_competition": DISCOUNT_BY_COMPETITION_SQL,
        "customer_concentration": CUSTOMER_CONCENTRATION_SQL,
        "provider_market_share": PROVIDER_MARKET_SHARE_SQL,
        "top_companies_by_region": TOP_COMPANIES_BY_REGION_SQL,
        "region_coverage": REGION_COVERAGE_SQL,
        "single_bidder_share": SINGLE_BIDDER_SHARE_SQL,
        "top_companies": TOP_COMPANIES_SQL,
        "company_leaderboard": COMPANY_LEADERBOARD_SQL,
        "company_position": COMPANY_POSITION_SQL,
        "rating_percentile": RATING_PERCENTILE_SQL,
        "region_competitors": REGION_COMPETITORS_SQL,
        "search_companies": SEARCH_COMPANIES_SQL,
        "company_type_distribution": COMPANY_TYPE_DISTRIBUTION_SQL,
        "unclassified_winners": UNCLASSIFIED_WINNERS_SQL,
        "top_non_contractors": TOP_NON_CONTRACTORS_SQL,
        "high_impact_non_contractors": HIGH_IMPACT_NON_CONTRACTORS_SQL,
        "select_detail_backlog": SELECT_DETAIL_BACKLOG_SQL,
        "next_grade_gap": NEXT_GRADE_GAP_SQL,
        "company_card": COMPANY_CARD_SQL,
        "company_top_contracts": COMPANY_TOP_CONTRACTS_SQL,
        "company_monthly_activity": COMPANY_MONTHLY_ACTIVITY_SQL,
        "company_top_customers": COMPANY_TOP_CUSTOMERS_SQL,
        "rating_breakdown": RATING_BREAKDOWN_SQL,
        "rating_indicators": RATING_INDICATORS_SQL,
        "top_rated_benchmark": TOP_RATED_BENCHMARK_SQL,
        "benchmark_gap": BENCHMARK_GAP_SQL,
        "indicator_gaps": INDICATOR_GAPS_SQL,
        "compare_summary": COMPARE_SUMMARY_SQL,
        "peer_comparison": PEER_COMPARISON_SQL,
        "compare_ratings_pivot": COMPARE_RATINGS_PIVOT_SQL,
        "peer_ratings_pivot": PEER_RATINGS_PIVOT_SQL,
        "common_customers": COMMON_CUSTOMERS_SQL,
        "compare_monthly": COMPARE_MONTHLY_SQL,
        "rating_changes": RATING_CHANGES_SQL,
        "enrich_tender_regions": ENRICH_TENDER_REGIONS_SQL,
        "enrich_companies": ENRICH_COMPANIES_SQL,
        "co_bidding_pairs": CO_BIDDING_PAIRS_SQL,
        "provider_win_rate": PROVIDER_WIN_RATE_SQL,
        "customer_directory": CUSTOMER_DIRECTORY_SQL,
        "bidder_rating_at_bid": BIDDER_RATING_AT_BID_SQL,
        "comparable_contracts": COMPARABLE_CONTRACTS_SQL,
        "deal_text_search": DEAL_TEXT_SEARCH_SQL,
    }
    return {k: v.replace("{as_of}", as_of).replace("{subjects}", subjects) for k, v in sqls.items()}
