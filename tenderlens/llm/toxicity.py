"""Toxicity scores from weak supervision.

Many simple voters look at each text: lexicons of words and word beginnings,
mined from labelled rows, and patterns such as shouting. A generative label model
learns from the votes on all documents how accurate each voter is and how far
voters repeat each other, and turns every combination of votes into a
probability. A linear classifier trained on those probabilities then scores texts,
also those on which no voter fires.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.linear import LinearModel, NgramFeatures, bounded_sample, squash, train
from tenderlens.llm.words import text_bytes

FEATURES = NgramFeatures(words=(1,), chars=(), starts=(4, 5, 6), presence=True, plain=True)
LEXICONS = 10
VOTERS = LEXICONS + 2  # and two patterns; 2 ** VOTERS combinations of votes are possible
LEAST_ODDS = 8.0
LEAST_EVIDENCE = 18.0
TRAINING_ROWS = 16000
LASSO = 3e-4
CHANCE_AGREEMENT = 0.2


def _pack(terms: np.ndarray) -> bytes:
    """Sorted distinct feature numbers of at most 18 bits in two bytes each, behind
    the count of each pair of leading bits."""
    return np.bincount(terms >> 16, minlength=4).astype("<u4").tobytes() + (terms & 0xFFFF).astype("<u2").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    leading = np.repeat(np.arange(4) << 16, np.frombuffer(packed, "<u4", 4))
    return np.frombuffer(packed, "<u2", offset=16) + leading


def _patterns(text: bytes) -> int:
    """Votes of the two patterns: shouting, and many exclamation marks."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, small = int(letters[65:91].sum()), int(letters[97:123].sum())
    return (capitals > small) << LEXICONS | (20 * int(letters[33]) > capitals + small) << (LEXICONS + 1)


def _terms(text: bytes) -> np.ndarray:
    return np.unique(np.concatenate(list(FEATURES.groups(text)))).astype(np.int64)


def packed_terms(text: Column) -> Column:
    """All that voters look at: a text's distinct ``terms``, packed, and ``patterns``."""

    @F.arrow_udf("struct<terms binary, patterns int>")
    def pack(texts: pa.Array) -> pa.Array:
        found = [(_pack(_terms(t)), _patterns(t)) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.binary()), pa.array([p for _, p in found], pa.int32())],
                                          ["terms", "patterns"])

    return pack(text)


def mine_lexicons(labelled: DataFrame) -> np.ndarray:
    """For each feature number, the lexicons that list it, as bits, from rows with
    ``toxic`` and packed ``terms``.

    A term is listed when labelled toxic texts hold it at ``LEAST_ODDS`` times
    the rate of others and a likelihood-ratio test rules out chance; terms are
    dealt to the lexicons in turn by strength.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << FEATURES.bits), np.int64)
        for batch in batches:
            for toxic, terms in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[int(toxic), _unpack(terms)] += 1
        seen = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[1, seen]), pa.array(found[0, seen])],
                                         ["term", "toxic", "other"])

    totals = labelled.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in totals}
    terms = (labelled.select("toxic", "terms").mapInArrow(count, "term long, toxic long, other long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where("toxic > 0").toPandas())  # at most one row per feature number
    share = max(1, n.get(1, 0)) / max(1, sum(n.values()))
    found, other = terms["toxic"], terms["other"]
    terms["odds"] = found / (other + 0.5) * (1 - share) / share
    terms["evidence"] = 2 * (found * np.log(found / ((found + other) * share))
                             + other * np.log(np.maximum(other, 1) / ((found + other) * (1 - share) + 1e-9)))
    terms = terms[(terms["odds"] >= LEAST_ODDS) & (terms["evidence"] >= LEAST_EVIDENCE)]
    terms = terms.sort_values(["evidence", "term"], ascending=[False, True])
    lexicons = np.zeros(1 << FEATURES.bits, np.int32)
    lexicons[terms["term"].to_numpy(np.int64)] = 1 << (np.arange(len(terms)) % LEXICONS)
    return lexicons


def votes(terms: Column, patterns: Column, lexicons: np.ndarray) -> Column:
    """Which voters fire on a text, as bits."""

    @F.arrow_udf("int")
    def vote(packed: pa.Array, fired: pa.Array) -> pa.Array:
        return pa.array([int(np.bitwise_or.reduce(lexicons[_unpack(t)], initial=f)) for t, f in zip(packed.to_pylist(), fired.to_pylist())], pa.int32())

    return vote(terms, patterns)


def label_model(combinations: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of toxicity for each combination of votes.

    Expectation-maximisation over all documents (``counts`` per combination)
    estimates how often each voter fires on toxic and on other texts; labelled
    rows (``known``, per combination and label) keep their label. Voters that
    agree beyond what the label explains share their weight.
    """
    fires = (combinations[:, None] >> np.arange(VOTERS) & 1).astype(float)
    toxic = (known[:, 1] + 0.05) / (known.sum(1) + 1.0)
    unknown = np.maximum(counts - known.sum(1), 0)
    for _ in range(rounds):
        shares = unknown * toxic + known[:, 1], unknown * (1 - toxic) + known[:, 0]
        rates, overlap = [], np.zeros((VOTERS, VOTERS))
        for share in shares:
            rate = (share @ fires + 0.5) / (share.sum() + 1.0)
            apart = fires - rate
            spread = (apart * share[:, None]).T @ apart / (share.sum() + 1.0)
            scale = np.sqrt(np.diag(spread)) + 1e-9
            overlap += np.maximum(spread / np.outer(scale, scale) - CHANCE_AGREEMENT, 0) / 2
            rates.append(rate)
        weight = 1 / (1 + overlap.sum(1) - np.diag(overlap))
        evidence = fires * np.log(rates[0] / rates[1]) + (1 - fires) * np.log((1 - rates[0]) / (1 - rates[1]))
        toxic = squash(np.log((shares[0].sum() + 1) / (shares[1].sum() + 1)) + evidence @ weight)
    return toxic


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit the scorer on ``doc_id`` and ``text`` of ``docs`` and the ``toxic``
    labels given.

    The lexicons are mined from all labelled documents, the label model sees the
    votes on all documents and every label, and the classifier learns from about
    ``training_rows`` documents, labelled or not; true labels only calibrate it.
    Without toxic labels, all texts score alike.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    # Terms meet the labels by a shuffle at any size; whole texts stay where they are.
    looked_at = docs.select("doc_id", packed_terms(F.col("text")).alias("p")).select("doc_id", "p.*")
    lexicons = mine_lexicons(looked_at.select("doc_id", "terms").join(known.hint("merge"), "doc_id"))
    counts = (looked_at.select("doc_id", votes(F.col("terms"), F.col("patterns"), lexicons).alias("votes"))
              .join(known.hint("merge"), "doc_id", "left")
              .groupBy("votes", "toxic").count().toPandas())  # 3 * 2 ** VOTERS rows at most
    every, sure = counts.groupby("votes")["count"].sum(), counts.dropna()
    by_label = np.zeros((1 << VOTERS, 2))
    by_label[sure["votes"], sure["toxic"].astype(int)] = sure["count"]
    combinations = every.index.to_numpy(np.int64)
    probable = np.zeros(1 << VOTERS)
    probable[combinations] = label_model(combinations, every.to_numpy(float), by_label[combinations])

    @F.arrow_udf("double")
    def posterior(combination: pa.Array) -> pa.Array:
        return pa.array(probable[combination.to_numpy()])

    rows = (bounded_sample(docs, "doc_id", training_rows).join(known, "doc_id", "left")
            .withColumn("p", packed_terms(F.col("text")))
            .select("text", "toxic", posterior(votes(F.col("p.terms"), F.col("p.patterns"), lexicons)).alias("posterior")).checkpoint())
    return train(rows, "text", F.col("posterior"), FEATURES, truth=F.coalesce("toxic", "posterior"), lasso=LASSO)


def toxicity(text: Column, model: LinearModel) -> Column:
    """Probability that a text is toxic; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t) for t in text_bytes(texts)], pa.float64())

    return score.asNondeterministic()(text)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score of every document in ``folder``. Labels of a fifth of the rows are
    held out, to measure the scores on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
