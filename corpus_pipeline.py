"""From raw documents to a training mix, one stage after another.

Every stage takes the documents that the one before kept and returns documents;
the last returns what the mix takes from them. Every row is a document of its
own, also when its ``doc_id`` is NULL or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.decontamination import benchmark_copies
from tenderlens.llm.mixture import mix
from tenderlens.llm.personal_data import replace_personal_data
from tenderlens.llm.quality_rules import judge_quality, learn_quality
from tenderlens.llm.simhash import near_duplicates
from tenderlens.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the counting rules and the quality model."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, model).where("quality_verdict.kept").select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same rows with a unique ``_row``, written first so that all reads agree on it."""
    path = f"{checkpoint_dir(spark)}/rows-{spark.sql('select uuid()').first()[0]}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one
    without id only where no other has any. A hash of the text decides between
    equal ids."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), "_row")
    first = (rows.select("_row", rank.alias("rank")).join(groups, "_row")
             .groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a test item. The text alone decides, so
    its digest stands for the id."""
    digest = F.sha2("text", 256)
    found = benchmark_copies(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    copies = found.select(F.col("doc_id").alias("_digest")).distinct()
    return docs.join(copies, digest == F.col("_digest"), "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    return replace_personal_data(docs, key="surrogates-1").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix uses, with the words it takes and where they go."""
    rows = _numbered(spark, docs)
    taken = mix(rows, keep=("_row",)).where("taken > 0").select("_row", "taken", "spans")
    return rows.join(taken, "_row").select(*docs.columns, "taken", "spans")


STAGES = [("quality rules", good_documents), ("near-duplicates", one_of_each), ("benchmark copies", unseen_by_benchmarks),
          ("personal data", without_personal_data), ("source mix", weighted_mix)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each result is written to
    the shared checkpoint folder and read back, so a lost executor costs no more
    than the stage at hand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_dir(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
