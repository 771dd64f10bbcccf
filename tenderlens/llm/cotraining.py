"""Document quality from two views that teach each other.

One classifier reads the text, the other only what is known about the page: its
source, language and size. Starting from labelled rows, each round lets both
classifiers judge all other documents, and either one learns from a sample of
those that the other is sure of, spread over sources and languages. In the end
both calibrated probabilities are combined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.linear import LinearModel, NgramFeatures, bounded_sample, spread_sample, squash, train
from tenderlens.llm.words import text_bytes

TEXT = NgramFeatures()
PAGE = NgramFeatures(words=(1, 2), chars=(), bits=14, presence=True)
TRAINING_ROWS = 2500
POOL_ROWS = 2500
ROUNDS = 2
SURE = 0.95
_ORIGINS = 1 << 16


def page_view(docs: DataFrame) -> Column:
    """Page metadata as a line of words. NULLs and absent columns are left out."""
    parts = [F.concat(F.lit(f"{c}="), F.translate(F.col(c).cast("string"), " \t\n", "___"))
             for c in ("source", "lang") if c in docs.columns]
    if "n_chars" in docs.columns:
        parts.append(F.concat(F.lit("size="), F.floor(2 * F.log2(1 + F.abs("n_chars"))).cast("string")))
    return F.concat_ws(" ", *parts)


def _probability(view: str, model: LinearModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t) for t in text_bytes(texts)], pa.float64())

    return score.asNondeterministic()(F.col(view))


def co_train(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> tuple[LinearModel, LinearModel, float]:
    """Text classifier, page classifier and the share of good documents.

    Fitted on about ``TRAINING_ROWS`` labelled documents and, per round, on
    about ``POOL_ROWS`` of all sure answers for unlabelled ones.
    """
    origin = F.xxhash64(*[c for c in ("source", "lang") if c in docs.columns], F.lit("origin"))
    views = docs.select("doc_id", "text", page_view(docs).alias("page"), F.pmod(origin, F.lit(_ORIGINS)).alias("origin"))
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = views.join(F.broadcast(bounded_sample(known, "doc_id", TRAINING_ROWS)), "doc_id").checkpoint()
    numbered = views.withColumn("row", F.xxhash64("doc_id", "text", "page"))  # ids may repeat
    good = labelled.agg(F.avg("label")).first()[0]
    columns = ["text", "page", "label"]
    for_text = for_page = labelled.select(*columns)
    for step in range(rounds + 1):
        models = (train(for_text, "text", F.col("label"), TEXT), train(for_page, "page", F.col("label"), PAGE, lasso=1e-3))
        if step < rounds:
            # Texts are judged where they are read; only their scores meet the labels.
            judged = (numbered.select("doc_id", "row", "origin", _probability("text", models[0]).alias("by_text"),
                                      _probability("page", models[1]).alias("by_page"))
                      .join(known, "doc_id", "left_anti").drop("doc_id").dropDuplicates(["row"]).checkpoint())
            by_text, by_page = (
                spread_sample(judged.where((F.col(by) >= SURE) | (F.col(by) <= 1 - SURE)), "row", "origin", POOL_ROWS)
                .select("row", F.lit(by).alias("by"), F.round(by).alias("label")) for by in ("by_text", "by_page"))
            sure = (numbered.join(F.broadcast(by_text.unionByName(by_page)), "row").select("row", "by", *columns)
                    .dropDuplicates(["row", "by"]).checkpoint())
            for_text = labelled.select(*columns).unionByName(sure.where("by = 'by_page'").select(*columns))
            for_page = labelled.select(*columns).unionByName(sure.where("by = 'by_text'").select(*columns))
    return *models, 0.5 if good is None else min(max(good, 0.01), 0.99)


def classify_quality(docs: DataFrame, models: tuple[LinearModel, LinearModel, float]) -> DataFrame:
    """Add ``text_score``, ``page_score``, ``quality_score`` (probabilities of good
    quality) and ``good`` to every document.

    The views count as independent evidence, so their log-odds add up and the
    common share of good documents counts once. A NULL text or missing metadata
    is scored as an empty view.
    """
    by_text, by_page, share = models

    @F.arrow_udf("text_score double, page_score double, quality_score double")
    def score(texts: pa.Array, pages: pa.Array) -> pa.Array:
        p = np.array([[by_text.probability(t), by_page.probability(m)]
                      for t, m in zip(text_bytes(texts), text_bytes(pages))]).reshape(-1, 2)
        odds = np.log(p / (1 - p)).sum(1) - np.log(share / (1 - share))
        return pa.StructArray.from_arrays([pa.array(p[:, 0]), pa.array(p[:, 1]), pa.array(squash(odds))],
                                          ["text_score", "page_score", "quality_score"])

    names = ("text_score", "page_score", "quality_score")
    return (docs.withColumn("_scores", score.asNondeterministic()(F.col("text"), page_view(docs)))
            .withColumns({n: F.col("_scores")[n] for n in names})
            .withColumn("good", F.col("quality_score") >= 0.5).drop("_scores"))


def quality_classes(spark, folder: str) -> DataFrame:
    """Scores of every document in ``folder``; ``kept`` tells the good ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = co_train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify_quality(docs, models).select(
        "doc_id", F.col("good").alias("kept"), "quality_score", "text_score", "page_score")
