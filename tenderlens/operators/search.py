"""Searches for many saved texts at once: companies by similar names, deals by words.

A word is a run of letters and digits; case does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir

CLOSE = (0.7, 0.5, 0.4)  # similarities at which a search for names looks whether it has enough

def text_words(text: Column) -> Column:
    """The words of a text in lower case, repeats included; none for NULL."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def trigrams(text: Column) -> Column:
    """The set of three-character sequences of a text's words, each with two
    spaces before it and one after."""
    per_word = F.transform(text_words(text), lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) + 1), lambda k: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), k, F.lit(3))))
    return F.array_distinct(F.flatten(per_word))


def _top(found: DataFrame, searches: DataFrame, score: str, key: str, limit: int) -> DataFrame:
    """The best ``limit`` rows per text, for every search with that text. Spark keeps
    the best of each partition before it shuffles."""
    order = Window.partitionBy("search_text").orderBy(F.desc(score), key)
    best = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit)
    return searches.join(best, "search_text")


def alike_names(texts: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """``search_text``, ``name`` and ``similarity`` of the pairs that share at least
    ``threshold`` of their trigrams. Both tables hold ``grams``, rarest first.

    Such a pair shares one of the trigrams that are left in each set after setting aside
    as many of the most frequent ones as ``threshold`` of the set, less one. The first
    that it shares also leaves enough trigrams behind it in both. Only pairs that meet
    so are compared as whole sets: a trigram that most names hold pairs nothing by itself.
    """
    def rare(sets: DataFrame, key: str, n: str, place: str) -> DataFrame:
        size = F.size("grams")
        return (sets.select(key, size.alias(n), F.posexplode("grams").alias(place, "gram"))
                .where(F.col(place) <= F.col(n) - F.ceil(F.col(n) * F.lit(threshold) - 1e-9)))

    behind = F.least(F.col("n") - F.col("place"), F.col("of_name") - F.col("name_place"))
    enough = behind >= (F.col("n") + F.col("of_name")) * (threshold / (1 + threshold)) - 1e-6
    sizes = F.least("n", "of_name") >= F.greatest("n", "of_name") * (threshold - 1e-9)
    pairs = (rare(texts, "search_text", "n", "place").join(rare(names, "name", "of_name", "name_place"), "gram")
             .where(sizes & enough).select("search_text", "name").distinct())
    shared = F.size(F.array_intersect("grams", "name_grams"))
    return (pairs.join(texts, "search_text").join(names.withColumnRenamed("grams", "name_grams"), "name")
            .withColumn("similarity", shared / (F.size("grams") + F.size("name_grams") - shared))
            .where(F.col("similarity") >= threshold).select("search_text", "name", "similarity"))


def similar_company_search(searches: DataFrame, companies: DataFrame, threshold: float = 0.3, limit: int = 10) -> DataFrame:
    """Companies whose name or an alias shares enough trigrams with each search text.

    Close names are looked for first: a text with ``limit`` companies closer than some
    similarity needs no others, and close names are found by far fewer trigrams. The
    remaining texts go on to the next lower similarity, down to ``threshold``. Equal
    names and equal texts are compared once.
    """
    checkpoint_dir(companies.sparkSession)
    wanted = searches.where("target = 'company'").select("search_id", "search_text")
    aliases = F.explode(F.array_append(F.coalesce("raw_names", F.array().cast("array<string>")), F.col("canonical_name")))
    named = companies.select("stir", aliases.alias("name")).where("name is not null").distinct()
    names = named.select("name").distinct().withColumn("gram", F.explode(trigrams(F.col("name"))))
    texts = wanted.select("search_text").distinct().withColumn("gram", F.explode(trigrams(F.col("search_text"))))
    frequency = names.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))

    def by_rarity(sets: DataFrame, key: str) -> DataFrame:
        order = F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram")))
        return sets.join(frequency, "gram", "left").groupBy(key).agg(order["gram"].alias("grams")).checkpoint()

    names, texts = by_rarity(names, "name"), by_rarity(texts, "search_text")
    order, best = Window.partitionBy("search_text").orderBy(F.desc("similarity"), "stir"), None
    for least in [s for s in CLOSE if s > threshold] + [threshold]:
        per_company = (alike_names(texts, names, least).join(named, "name").groupBy("search_text", "stir")
                       .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "name")).alias("best"))
                       .select("search_text", "stir", F.col("best.name").alias("matched_name"), (-F.col("best.distance")).alias("similarity")))
        found = per_company.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit).checkpoint()
        full = found.where(F.col("position") == limit).select("search_text")
        done = found if least == threshold else found.join(full, "search_text", "left_semi")
        best = done if best is None else best.unionByName(done)
        texts = texts.join(full, "search_text", "left_anti")
    return wanted.join(best, "search_text").select("search_id", "position", "stir", "matched_name", "similarity")


def deals_in_reach(wanted: DataFrame, deals: DataFrame, k: float, b: float, limit: int) -> DataFrame:
    """``search_text``, ``score`` and ``deal_ids`` of all deals that can be among the best
    ``limit`` for each distinct text of ``wanted``; ``first`` is the smallest of these ids.

    Only words that somebody searches for leave the scan of the descriptions. Deals of
    one length that hold the same of these words equally often score alike in every
    search, so they are scored together, and the first ``limit`` of them stand for all.

    A word's ``limit``-th best deal bounds what a search has to beat. Words too common to
    get there, even together and at their best, add to a score but bring no deal into it;
    the others lead to the deals that are scored, each in whole.
    """
    checkpoint_dir(deals.sparkSession)
    terms = wanted.select("search_text", F.explode(F.array_distinct(text_words(F.col("search_text")))).alias("word"))
    texts = deals.select("deal_id", text_words(F.col("deal_description")).alias("words"))
    whole = texts.agg(F.count(F.lit(1)).alias("deals"), F.avg(F.size("words")).alias("mean_words"))  # one row
    held = (texts.select("deal_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))
            .join(terms.select("word").distinct(), "word", "left_semi").repartition("deal_id")
            .groupBy("deal_id", "n_words", "word").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("deal_id", "n_words").agg(F.array_sort(F.collect_list(F.struct("word", "times"))).alias("held")))
    alike = Window.partitionBy("n_words", "held").orderBy("deal_id")
    kinds = (held.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= limit)
             .groupBy("n_words", "held").agg(F.collect_list("deal_id").alias("deal_ids"), F.min("deal_id").alias("first"))
             .crossJoin(F.broadcast(whole.select("mean_words")))
             .withColumn("length", k * (1 - b + b * F.col("n_words") / F.col("mean_words"))).drop("n_words", "mean_words").checkpoint())
    holders = held.select(F.explode("held.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("deals") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    rarities = holders.crossJoin(F.broadcast(whole)).select("word", rarity.alias("rarity")).checkpoint()

    def weight(rarity: Column, times: Column) -> Column:
        return rarity * times * (k + 1) / (times + F.col("length"))

    # Of each word: its best weight, and the one that ``limit`` deals reach.
    best = Window.partitionBy("word").orderBy(F.desc("part"), F.desc("n"))
    parts = kinds.select("length", F.size("deal_ids").alias("n"), F.inline("held")).select("word", "n", weight(F.lit(1.0), F.col("times")).alias("part"))
    tops = (parts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= limit)
            .withColumn("reached", F.sum("n").over(best.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("word").agg(F.max("part").alias("most"), F.max(F.when(F.col("reached") >= limit, F.col("part"))).alias("enough")))
    of_text = Window.partitionBy("search_text")
    bar = F.coalesce(F.max(F.col("rarity") * F.col("enough")).over(of_text), F.lit(0.0)) - 2e-6  # scores are rounded
    together = F.sum(F.col("rarity") * F.col("most")).over(of_text.orderBy(F.col("rarity") * F.col("most"), "word").rowsBetween(Window.unboundedPreceding, 0))
    queries = (terms.join(rarities, "word").join(tops, "word").select("search_text", "word", "rarity", bar.alias("bar"), together.alias("together"))
               .groupBy("search_text", "bar").agg(F.array_sort(F.collect_list(F.struct("word", "rarity"))).alias("terms"),
                                                  F.array_sort(F.collect_list(F.when(F.col("together") >= F.col("bar"), F.col("word")))).alias("leading")))
    leads = queries.select("*", F.explode("leading").alias("word"))
    times = F.map_from_entries("held")
    score = F.round(F.aggregate("terms", F.lit(0.0), lambda total, t: total + weight(t["rarity"], F.coalesce(F.col("times")[t["word"]], F.lit(0)))), 6)
    return (kinds.select("deal_ids", "first", "length", times.alias("times"), F.explode("held.word").alias("word")).join(leads, "word")
            # A deal with several leading words is scored at the first.
            .where(F.col("word") == F.get(F.filter("leading", lambda w: F.col("times")[w].isNotNull()), 0))
            .select("search_text", "deal_ids", "first", "bar", score.alias("score")).where("score >= bar"))


def deal_text_search(searches: DataFrame, deals: DataFrame, k: float = 1.2, b: float = 0.75, limit: int = 10) -> DataFrame:
    """The most relevant deals (BM25) for each search text."""
    wanted = searches.where("target = 'deal'").select("search_id", "search_text")
    scored = deals_in_reach(wanted.select("search_text").distinct(), deals, k, b, limit)
    order = Window.partitionBy("search_text").orderBy(F.desc("score"), "first")
    found = (scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
             .select("search_text", "score", F.explode("deal_ids").alias("deal_id")))
    return _top(found, wanted, "score", "deal_id", limit).select("search_id", "position", "deal_id", "score")


DEAL_TEXT_SEARCH_SQL = """
with texts as (select deal_id, regexp_extract_all(lower(deal_description), '[\\p{L}\\p{Nd}]+') as words from tender_results),
searches as (select search_id, list_distinct(regexp_extract_all(lower(search_text), '[\\p{L}\\p{Nd}]+')) as words
             from saved_searches where target = 'deal' and search_text is not null),
terms as (select search_id, unnest(words) as word from searches),
postings as (select deal_id, len(words) as n_words, word, count(*) as times
             from (select deal_id, words, unnest(words) as word from texts) group by all),
held as (select word, count(*) as holders from postings group by word),
scored as (
  select search_id, deal_id, round(sum(
      ln(1 + ((select count(*) from texts) - holders + 0.5) / (holders + 0.5)) * times * 2.2
      / (times + 1.2 * (0.25 + 0.75 * n_words / (select avg(len(words)) from texts)))), 6) as score
  from terms join postings using (word) join held using (word) group by search_id, deal_id)
select search_id, row_number() over (partition by search_id order by score desc, deal_id)::int as position, deal_id, score
from scored qualify position <= 10
"""
