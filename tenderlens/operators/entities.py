"""Entity resolution for deals that lost their provider key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.operators.normalize import canonical_company_name, strip_ws


def resolve_missing_providers(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Propose a provider STIR for deals without one, when the provider name
    points to exactly one company: by its canonical form against canonical
    names, or exactly against aliases.

    Distinct provider names are resolved once and joined back, so a name
    shared by many deals is looked up a single time.
    """
    lost = deals.where(F.col("provider_stir").isNull()
                       & (strip_ws(F.coalesce(F.col("provider_name"), F.lit(""))) != ""))
    names = lost.select("provider_name").distinct().withColumn(
        "_canon", canonical_company_name(F.col("provider_name")))
    by_canon = (companies.where(F.col("canonical_name").isNotNull() & (F.col("canonical_name") != ""))
                .select(F.col("canonical_name").alias("_canon"), "stir"))
    by_alias = (companies.select("stir", F.explode(F.coalesce("raw_names", F.array().cast("array<string>")))
                                 .alias("provider_name")).distinct())
    hits = (names.join(by_canon, "_canon", "inner").select("provider_name", "stir")
            .unionByName(names.join(by_alias, "provider_name", "inner").select("provider_name", "stir")))
    resolved = (hits.groupBy("provider_name")
                .agg(F.count_distinct("stir").alias("candidates"), F.min("stir").alias("_one")))
    return (lost.select("deal_id", "provider_name")
            .join(resolved, "provider_name", "left")
            .select("deal_id", "provider_name",
                    F.coalesce(F.col("candidates"), F.lit(0).cast("long")).alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("_one")).alias("resolved_stir"))
            .orderBy("deal_id"))


def buyer_key(name: Column) -> Column:
    """What all spellings of a buyer's name share: no quotation marks or apostrophes,
    single spaces, upper case; '' for NULL."""
    bare = F.regexp_replace(F.coalesce(name, F.lit("")), "[«»\"“”„'‘’`ʻʼ]", "")
    return F.upper(F.trim(F.regexp_replace(bare, r"(?U)\s+", " ")))


def customer_directory(deals: DataFrame) -> DataFrame:
    """One row per buyer over all spellings of its name, under the spelling on the most
    deals (ties: the smallest), with its deals, volume, providers and dates."""
    pairs = (deals.groupBy("customer_name", "provider_stir")
             .agg(F.count(F.lit(1)).alias("tenders"), F.sum("deal_cost").alias("volume"),
                  F.min("deal_date").alias("first"), F.max("deal_date").alias("last"))
             .withColumn("buyer", buyer_key(F.col("customer_name"))))
    spellings = (pairs.groupBy("buyer", "customer_name")
                 .agg(F.sum("tenders").alias("tenders"), F.sum("volume").alias("volume"),
                      F.min("first").alias("first"), F.max("last").alias("last")))
    providers = pairs.groupBy("buyer").agg(F.count_distinct("provider_stir").alias("providers"))
    return (spellings.groupBy("buyer")
            .agg(F.min_by("customer_name", F.struct(-F.col("tenders"), "customer_name")).alias("customer_name"),
                 F.array_sort(F.collect_set("customer_name")).alias("spellings"), F.sum("tenders").alias("tenders"),
                 F.sum("volume").cast("decimal(28,2)").alias("volume"),
                 F.min("first").alias("first_deal_date"), F.max("last").alias("last_deal_date"))
            .join(providers, "buyer")
            .select("customer_name", "spellings", "tenders", "volume", "providers", "first_deal_date", "last_deal_date"))


# Reference SQL (DuckDB dialect).
CUSTOMER_DIRECTORY_SQL = r"""
WITH d AS (
  SELECT *, upper(trim(regexp_replace(translate(coalesce(customer_name, ''), '«»"“”„''‘’`ʻʼ', ''),
                                      '[\s\x{00A0}]+', ' ', 'g'))) AS buyer
  FROM tender_results),
s AS (SELECT buyer, customer_name, count(*) AS n FROM d GROUP BY 1, 2),
best AS (SELECT buyer, customer_name FROM s QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY n DESC, customer_name) = 1)
SELECT best.customer_name, list_sort(list_distinct(list(d.customer_name))) AS spellings, count(*) AS tenders,
       CAST(sum(deal_cost) AS DECIMAL(28,2)) AS volume, count(DISTINCT provider_stir) AS providers,
       min(deal_date) AS first_deal_date, max(deal_date) AS last_deal_date
FROM d JOIN best ON best.buyer = d.buyer GROUP BY d.buyer, best.customer_name
"""


def plain_name(name: Column) -> Column:
    """A name in lower-case Latin letters and digits only."""
    plain = F.lower(name)
    for letter, latin in vocab.LATIN_LETTERS:
        if len(latin) > 1:
            plain = F.replace(plain, F.lit(letter), F.lit(latin))
    single = [(c, latin) for c, latin in vocab.LATIN_LETTERS if len(latin) == 1]
    return F.regexp_replace(F.translate(plain, "".join(c for c, _ in single), "".join(x for _, x in single)), "[^a-z0-9]", "")


def match_notice_buyers(notices: DataFrame, deals: DataFrame, max_edits: int = 2) -> DataFrame:
    """The known buyer that each buyer named in a notice stands for, over both
    alphabets and up to ``max_edits`` typing errors; numbers in names have to agree.

    Known names are cut into one part more than errors are allowed, so one part stays
    whole in every match. It then lies at most that many places away in the other
    name: names meet in a join on such parts, and only those are compared.
    """
    parts = max_edits + 1
    start = lambda length, part: F.floor(length * part / parts).cast("int")
    digits = F.regexp_replace("plain", "[^0-9]", "").alias("digits")
    known = (deals.where("customer_name is not null").groupBy(plain_name(F.col("customer_name")).alias("plain"))
             .agg(F.min("customer_name").alias("customer_name")))
    named = notices.select("buyer_name").distinct().withColumn("plain", plain_name(F.col("buyer_name"))).where("plain != ''")
    asked, length, part = named.select("plain").distinct(), F.col("length"), F.col("part")
    which = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    size = start(length, part + 1) - start(length, part)
    cut = lambda at: F.substring("plain", at + 1, size).alias("piece")
    index = (known.select("plain", "customer_name", digits, F.length("plain").alias("length"), which)
             .select(F.col("plain").alias("known"), "customer_name", "digits", "length", "part", cut(start(length, part))))
    near = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    probes = (asked.select("plain", digits, F.explode(F.transform(near, lambda d: F.length("plain") + d)).alias("length")).where("length >= 0")
              .select("plain", "digits", "length", which).select("*", F.explode(near).alias("shift"))
              .withColumn("at", start(length, part) + F.col("shift")).where((F.col("at") >= 0) & (F.col("at") + size <= F.length("plain")))
              .select("plain", "digits", "length", "part", cut(F.col("at"))).distinct())
    edits = F.levenshtein("plain", "known")
    best = (probes.join(index, ["digits", "length", "part", "piece"]).select("plain", "known", "customer_name").distinct()
            .withColumn("edits", edits).where(F.col("edits") <= max_edits)
            .groupBy("plain").agg(F.min(F.struct("edits", "customer_name")).alias("best")))
    return named.join(best, "plain", "left").select("buyer_name", "best.customer_name", "best.edits")
