"""Training documents that hold copies, exact or edited, of benchmark items.

Short runs of words that are rare in the corpus serve as seeds: a document that
shares a seed with a test item gets the passage around it aligned with the item
(Smith-Waterman over words), and the alignment's score decides. Whether a run is
rare follows from how often its words occur in the whole corpus, not from how
often the run itself does, so an item copied into very many documents keeps its
seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.words import plain_text, text_bytes, window_hashes, word_hashes
from tenderlens.session import checkpoint_dir

SEED_WORDS = 3
RARE = 1e-8
LEAST_SEEDS = 5
MIN_SCORE = 0.5
LEAST_WORDS = 8  # a copy is worth so many matching words, or the whole of a shorter item
MISMATCH = GAP = 0.5

_SLOTS = 22


class _HashFilter:
    """Tells which hashes may be in a set, from a table of fixed size."""

    def __init__(self, hashes: DataFrame):
        column = hashes.columns[0]
        mask = (1 << _SLOTS) - 1
        slots = hashes.select(F.explode(F.array(
            F.shiftrightunsigned(column, 64 - _SLOTS), F.col(column).bitwiseAND(F.lit(mask)))).alias("slot")).distinct()
        self.table = np.zeros(1 << _SLOTS, bool)
        self.table[slots.toPandas()["slot"].to_numpy(np.int64)] = True  # at most one row per slot

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.table[hashes >> np.uint64(64 - _SLOTS)])
        return maybe[self.table[hashes[maybe] & np.uint64((1 << _SLOTS) - 1)]]


def _word_shares(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``word`` and the logarithm of its share of all words in the corpus; a
    word never seen counts as seen once."""
    known = _HashFilter(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(plain_text(t)) for t in text_bytes(batch.column(0))]
            found = [h[known.positions(h)] for h in hashes]
            seen, times = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *seen.view(np.int64).tolist()], pa.int64()),
                 pa.array([sum(map(len, hashes)), *times.tolist()], pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = (counts.where("word is null").first() or {"n": 1})["n"]
    return (words.join(counts, "word", "left")
            .select("word", F.log(F.coalesce("n", F.lit(1)) / F.lit(max(total, 1))).alias("share")))


def rare_seeds(docs: DataFrame, items: DataFrame, seed_words: int = SEED_WORDS, rare: float = RARE) -> DataFrame:
    """``item_id``, ``seed`` (a hash) and ``width`` of the rare word runs of each
    item, with the item's ``length`` in words.

    A run is rare when its words, strewn at random with their corpus frequency,
    would fall together at fewer than ``rare`` of all positions. The rarest
    ``LEAST_SEEDS`` runs of an item always count.
    """
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                hashes = word_hashes(plain_text(text))
                width = min(seed_words, len(hashes))
                if width:
                    words = hashes.view(np.int64).tolist()
                    rows += [(item, seed, width, len(words), words[k:k + width])
                             for k, seed in enumerate(window_hashes(hashes, width).view(np.int64).tolist())]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), *(pa.array(c, pa.int64()) for c in columns[1:4]),
                 pa.array(columns[4], pa.list_(pa.int64()))], ["item_id", "seed", "width", "length", "words"])

    id_type = items.schema["item_id"].dataType.simpleString()
    found = (items.where("item_id is not null").select("item_id", "text")
             .mapInArrow(runs, f"item_id {id_type}, seed long, width long, length long, words array<long>").distinct().checkpoint())
    run = ["item_id", "seed", "width", "length"]
    words = found.select(*run, F.explode("words").alias("word"))
    chance = (words.join(_word_shares(docs, words.select("word").distinct()), "word")
              .groupBy(*run).agg(F.sum("share").alias("chance")))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("chance", "seed"))
    return (chance.withColumn("place", place).where((F.col("chance") < math.log(rare)) | (F.col("place") <= LEAST_SEEDS))
            .select(*run))


def align(passage: list, item: list) -> tuple[float, int]:
    """Score of the best local alignment of two word lists, as a share of the
    item's words, and the position in the passage where it ends."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(item))}
    words = np.array([numbers.get(word, -1) for word in passage])
    slope = GAP * np.arange(1, len(words) + 1)
    row, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        straight = row[:-1] + np.where(words == numbers[word], 1.0, -MISMATCH)
        reached = np.maximum(np.maximum(straight, row[1:] - GAP), 0.0)
        row[1:] = np.maximum.accumulate(reached + slope) - slope  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / max(1, len(item)), end


def benchmark_copies(docs: DataFrame, items: DataFrame, seed_words: int = SEED_WORDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``passage`` of every copy found,
    one row per document and item; clean documents have no row. A copy scores at
    least ``min_score`` and matches ``LEAST_WORDS`` words or all of a shorter item,
    so a common phrase alone is none.

    Rows of ``docs`` with a NULL ``doc_id`` and of ``items`` with a NULL
    ``item_id`` are left out, as are texts without words. Repeated rows give one
    result. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    docs, items = docs.where("doc_id is not null").select("doc_id", "text"), items.select("item_id", "text").distinct()
    seeds = rare_seeds(docs, items, seed_words).checkpoint()
    known = _HashFilter(seeds.select("seed"))
    margin, widths = seeds.agg(F.coalesce(F.max("length"), F.lit(0)), F.sort_array(F.collect_set("width"))).first()

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                text = plain_text(text)
                hashes = word_hashes(text)
                runs = [window_hashes(hashes, width) for width in widths]
                places = [known.positions(r) for r in runs]
                if not any(map(len, places)):
                    continue
                found = np.concatenate([r[p] for r, p in zip(runs, places)]).view(np.int64)
                at = np.concatenate(places)
                order = np.argsort(at, kind="stable")
                words = text.split()
                for part in np.split(order, np.flatnonzero(np.diff(at[order]) > margin) + 1):
                    start = max(0, int(at[part[0]]) - margin)
                    rows.append((doc, start, b" ".join(words[start:int(at[part[-1]]) + seed_words + margin]),
                                 np.unique(found[part]).tolist()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()).cast(pa.string()), pa.array(columns[3], pa.list_(pa.int64()))],
                ["doc_id", "start", "passage", "seeds"])

    @F.arrow_udf("score double, enough boolean")
    def alignment(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        items = [plain_text(w).split() for w in text_bytes(wanted)]
        scores = [align(t.split(), item)[0] for t, item in zip(text_bytes(texts), items)]
        enough = [s * len(i) >= min(len(i), LEAST_WORDS) - 1e-9 for s, i in zip(scores, items)]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(enough, pa.bool_())], ["score", "enough"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    near = docs.mapInArrow(passages, f"doc_id {id_type}, start long, passage string, seeds array<long>").checkpoint()
    pairs = (near.select("doc_id", "start", F.xxhash64("passage").alias("of"), F.explode("seeds").alias("seed"))
             .join(seeds.select("item_id", "seed"), "seed").select("doc_id", "start", "of", "item_id").distinct())
    return (near.select("doc_id", "start", "passage", F.xxhash64("passage").alias("of"))
            .join(pairs, ["doc_id", "start", "of"]).join(items.withColumnRenamed("text", "wanted"), "item_id")
            .withColumn("found", alignment.asNondeterministic()("passage", "wanted")).where(F.col("found.enough") & (F.col("found.score") >= min_score))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("found.score", "passage")).alias("best"))
            .select("doc_id", "item_id", "best.score", "best.passage"))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every copy of a test item among the documents in ``folder``."""
    return benchmark_copies(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
