"""Block or allow pages by their URL: rules first, then a learned model.

Rules name a domain and the start of a path. URLs that no rule covers are judged
by gradient-boosted trees over lexical features, trained on the URLs whose verdict
the rules give.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.linear import bounded_sample
from tenderlens.session import checkpoint_dir

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_ROWS = 10_000
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _SMALL), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a host or one of its parent domains and the
    start of its path; NULL where none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.greatest(F.length(url), F.lit(1))
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, letter: total - F.when(
        letter == "", 0.0).otherwise((length - F.length(F.replace(url, letter, F.lit("")))) / length
                                     * F.log2((length - F.length(F.replace(url, letter, F.lit("")))) / length)))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {"length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
            "depth": F.regexp_count(path, F.lit("/[^/]")), "subdomains": F.regexp_count(host, F.lit(r"\.")),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length, "hyphens": F.regexp_count(host, F.lit("-")),
            "entropy": entropy, "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1)}


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (the
    model's probability of a block) of every row.

    A rule's verdict stands; elsewhere a score of 0.5 or more blocks. NULL and
    malformed URLs have an empty host and path and are scored like any other.
    If the rules give only one verdict, or none, there is nothing to learn: the
    rest is allowed with a NULL score. Other columns are not read.
    """
    checkpoint_dir(pages.sparkSession)
    rules = RULES if rules is None else rules
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    by_rule = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    lexical = _lexical(url, F.col("host"), F.col("path"))
    rows = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("suffix", F.substring_index("host", ".", -2))
            .withColumns({name: value.cast("double") for name, value in lexical.items()}))
    known = rows.where("rule is not null").withColumn("label", by_rule.cast("double"))
    by_suffix = (known.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias("suffix_blocked"),
                                             F.log1p(F.count("label")).alias("suffix_seen")))
    rows = rows.join(by_suffix, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
    verdict = F.when(F.col("rule").isNull(), F.when(F.col("score") >= 0.5, "block").otherwise("allow")).when(
        by_rule, "block").otherwise("allow")
    result = ["page_id", "host", "path", "rule", verdict.alias("verdict"), "score"]
    if known.select("label").distinct().count() < 2:
        return rows.withColumn("score", F.lit(None).cast("double")).select(*result)
    assembled = VectorAssembler(inputCols=[*lexical, "suffix_blocked", "suffix_seen"], outputCol="features").transform(rows)
    sample = bounded_sample(assembled.where("rule is not null").select("url", "features", by_rule.cast("double").alias("label")), "url", training_rows)
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(sample.select("features", "label").repartition(2, "features").checkpoint())
    return trees.transform(assembled).withColumn("score", vector_to_array("probability")[1]).select(*result)


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on the URL of every page in ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
