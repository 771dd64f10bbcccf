"""Quality verdicts for documents: counting rules and a learned text model.

The rules reject texts with too few words or too much repetition. Everything
else is judged by a logistic regression over hashed word and character n-grams,
fitted on labelled quality rows, calibrated to probabilities and compared with a
fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.linear import LinearModel, NgramFeatures, bounded_sample, train
from tenderlens.llm.words import covered, distinct, text_bytes, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_PROBABILITY = 0.5
TRAINING_ROWS = 4000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ", ".join(f"{c} long" for c in _COUNTS) + ", probability double"


def text_counts(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines and words inside
    repeated five-word windows of one text."""
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(of_byte.sum() - of_byte[0x80:0xC0].sum() - of_byte[0x20] - of_byte[0x09:0x0E].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(hashes, 5)
    repeated = 0
    if len(windows):
        _, which = distinct(windows)
        repeated = int(covered(np.bincount(which)[which] > 1, 5, len(words)).sum())
    return len(words), chars, int(sum(of_byte[s] for s in SYMBOLS)), len(lines) - len(set(lines)), repeated


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit the text model on about ``training_rows`` labelled documents.
    Rows with a NULL label do not count."""
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", training_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train(rows, "text", F.col("quality"), NgramFeatures())


def quality_measures(text: Column, model: LinearModel) -> Column:
    """Counts and the probability of good quality of each text, as a struct."""

    @F.arrow_udf(_MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for t in text_bytes(texts):
            words = t.split()
            hashes = word_hashes(t)
            rows.append((*text_counts(t, words, hashes), model.probability(t, hashes)))
        columns = list(zip(*rows)) or [()] * 6
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.float64())],
            [*_COUNTS, "probability"])

    return measure.asNondeterministic()(text)  # else a filter on the result measures every text again


def judge_quality(docs: DataFrame, model: LinearModel, threshold: float = KEEP_PROBABILITY) -> DataFrame:
    """Add the struct ``quality_verdict`` to every document: the counts,
    ``base_failed``, ``probability`` and ``kept``.

    A NULL or empty text has zero words and fails the rules. All input columns
    stay as they are; equal texts get equal verdicts.
    """
    m = F.col("_measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    return (docs.withColumn("_measures", quality_measures(F.col("text"), model))
            .withColumn("quality_verdict", F.struct(
                *[m[c].alias(c) for c in _COUNTS], failed.alias("base_failed"), m["probability"].alias("probability"),
                (~failed & (m["probability"] >= threshold)).alias("kept")))
            .drop("_measures"))


def quality_rules(spark, folder: str) -> DataFrame:
    """Counts and verdict of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    v = F.col("quality_verdict")
    return judge_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", *[v[c].alias(c) for c in (*_COUNTS, "base_failed", "kept", "probability")])
