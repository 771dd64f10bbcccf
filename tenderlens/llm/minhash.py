"""Near-duplicate groups of documents by SuperMinHash (Ertl, 2017).

In a SuperMinHash signature each shingle ranks all slots by a permutation of its
own, and a slot keeps the smallest rank seen, with a random fraction behind it. The
ranks of one shingle exclude each other, so the share of equal slots estimates the
similarity with less variance than independent hashes; and once every slot is
filled at some rank, later ranks can't win and are never computed.

Bands of slots lead to candidates. Instead of all pairs of a band, each text first
meets one hub of it, the text that shares most bands with others; only texts that
are still in different groups afterwards are paired. Each text also has a parity
sketch (Mitzenmacher, Pagh and Pham, 2014): one bit for whether an odd number of its
shingles falls on a place. Two texts differ in at least as many shingles as bits, which
rules out most pairs without loss. Every link is confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import mixed, text_bytes, window_hashes, word_hashes
from tenderlens.operators.graph import connected_components
from tenderlens.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SLOTS = 200
BAND_SLOTS = 5  # of 40 bands; texts of similarity 0.8 miss each other in all of them once in 7 million times
SKETCH_SLOTS = 192  # with four bits each
SKETCH_SLACK = 4.5  # standard deviations
PARITY_BITS = 1024
MARKS = 1 << 25
_PERMUTATIONS = 4096
_SHINGLES_AT_ONCE = 1 << 18

_slot_of = np.argsort(mixed(np.arange(1, _PERMUTATIONS * SLOTS + 1, dtype=np.uint64).reshape(-1, SLOTS)
                            * np.uint64(0x9E3779B97F4A7C15)), axis=1).astype(np.int64)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z in lower case. A text with
    fewer words is one shingle; without words, there is none."""
    hashes = word_hashes(text.lower())
    return np.unique(window_hashes(hashes, min(shingle_words, max(1, len(hashes)))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row of ``SLOTS`` numbers."""
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = best.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    shingle = np.concatenate([np.empty(0, np.uint64), *sets])
    mix = mixed(shingle)
    turn, row = (mix >> np.uint64(32)).astype(np.int64) % SLOTS, (mix % np.uint64(_PERMUTATIONS)).astype(np.int64)
    for rank in range(SLOTS):
        if not len(shingle):
            break
        slot = _slot_of[row, rank] + turn
        slot[slot >= SLOTS] -= SLOTS
        fraction = mixed(shingle + np.uint64((rank + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + slot, np.uint64(rank << 56) | fraction)
        full = best.max(axis=1) >> np.uint64(56) <= rank  # each slot has a value that later ranks can't beat
        left = ~full[owner]
        if not left.all():
            owner, shingle, turn, row = owner[left], shingle[left], turn[left], row[left]
    return best


def parities(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of a set of shingles, as bytes."""
    return np.packbits(np.bincount((mixed(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1)


def _signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``n_shingles``, ``digest`` of the set, ``bands``, ``sketch`` (four bits a slot) and ``parity`` of every row."""
    powers = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(BAND_SLOTS)], np.uint64)
    number = np.arange(SLOTS // BAND_SLOTS, dtype=np.uint64)

    def describe(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = signatures(sets)
        bands = mixed((found.reshape(len(sets), -1, BAND_SLOTS) * powers).sum(2, np.uint64) + number)
        some = (mixed(found[:, :SKETCH_SLOTS]) & np.uint64(15)).reshape(len(sets), -1, 16)
        sketch = (some << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, np.uint64)
        return bands.view(np.int64), sketch.view(np.int64)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, described, size, done = [], [], 0, 0
            digests, parity = [], []
            for text in text_bytes(batch.column(1)):
                sets.append(shingle_set(text, shingle_words))
                digests.append(xxhash.xxh3_128_digest(sets[-1]))
                parity.append(parities(sets[-1]))
                size += len(sets[-1])
                if size > _SHINGLES_AT_ONCE:
                    described.append(describe(sets[done:]))
                    sets[done:] = [len(s) for s in sets[done:]]
                    size, done = 0, len(sets)
            if done < len(sets):
                described.append(describe(sets[done:]))
                sets[done:] = [len(s) for s in sets[done:]]
            lists = (*(np.concatenate(x) for x in zip(*described)), np.stack(parity).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.int64()), pa.array(digests, pa.binary()),
                 *(pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.reshape(-1)) for x in lists)],
                ["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        (lambda batches: sign(b for b in batches if b.num_rows)),
        "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, parity array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets of the wanted rows (``doc_id``, ``digest``).

    A table of ``MARKS`` bits, whatever the number of rows, goes to the scan and
    holds back nearly all other texts before anything is shuffled.
    """
    def places(ids: list[int | None], digests: list[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(d, (i or 0) & (1 << 64) - 1) % MARKS for i, d in zip(ids, digests)], np.int64)

    @F.arrow_udf("long")
    def place(ids: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array(places(ids.to_pylist(), digests.to_pylist()) + 1)  # bitmaps count from 1

    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for row in (wanted.select(place("doc_id", "digest").alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("part"))
                .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect()):
        marks[row["part"] - 1] = np.frombuffer(bytes(row["bits"]), np.uint8)
    marks = marks.reshape(-1)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], batch.column(0).to_pylist()
            for i, text in zip(ids, text_bytes(batch.column(1))):
                shingles = shingle_set(text, shingle_words)
                digest = xxhash.xxh3_128_digest(shingles)
                at = int(places([i], [digest])[0])
                if marks[at >> 3] >> (at & 7) & 1:
                    found.append((i, digest, shingles.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                             ["doc_id", "digest", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id long, digest binary, shingles binary")
            .join(wanted, ["doc_id", "digest"], "left_semi")
            .groupBy("doc_id", "digest").agg(F.first("shingles").alias("shingles"))
            .select(F.col("doc_id").alias("key"), "shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar enough."""
    percent = round(100 * similarity)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) else 0
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    a, b = (sets.select(F.col("key").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("set_a", "set_b")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the smallest
    ``doc_id`` that links lead to, the document's own included.

    Two documents are linked when their sets of shingles have at least
    ``similarity`` (in whole percent, 0.8 or more) of their union in common. NULL
    and empty texts have no shingles and are linked with nothing. Repeated rows
    belong together; rows with a NULL ``doc_id`` never name a group of others.
    Other columns are not read, and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = _signed(docs, shingle_words).checkpoint()
    texts = (rows.where("doc_id is not null and n_shingles > 0").groupBy("digest")
             .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "sketch", "parity"), "doc_id").alias("t")).select("digest", "t.*")
             .withColumnRenamed("doc_id", "key").checkpoint())

    posts = texts.select("key", F.explode("bands").alias("band"))
    shared = posts.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = posts.join(shared, "band").checkpoint()
    weights = members.groupBy("key").agg(F.sum("size").alias("weight")).checkpoint()
    hubs = (members.join(weights, "key").groupBy("band")
            .agg(F.max_by("key", F.struct("weight", -F.col("key"))).alias("hub")))
    stars = members.join(hubs, "band").where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()

    about = texts.join(weights, "key", "left_semi").select("key", "digest", "n_shingles", "sketch", "parity").checkpoint()
    wanted = about.select(F.col("key").alias("doc_id"), "digest")
    sets = _sets_of(docs, wanted, shingle_words).checkpoint()

    def close(a: str, b: str):
        """Whether sizes, parities and sketches of two texts leave room for a link; sketches
        agree by chance in one of 16 slots that differ."""
        differ, expected = F.lit(0), SKETCH_SLOTS * (1 - similarity) * 15 / 16
        for k in range(SKETCH_SLOTS // 16):
            x = F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])
            x = x.bitwiseOR(F.shiftright(x, 2))
            differ += F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))
        sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
        odd = sum((F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
        return ((F.least(*sizes) >= (similarity - 1e-9) * F.greatest(*sizes))
                & (odd <= ((1 - similarity) / (1 + similarity) + 1e-9) * (sizes[0] + sizes[1]))
                & (differ <= expected + SKETCH_SLACK * expected ** 0.5))

    fact = F.struct("n_shingles", "sketch", "parity")
    a, b = (about.select(F.col("key").alias(side), fact.alias(f"of_{side}")) for side in "ab")
    links = _confirmed(stars.join(a, "a").join(b, "b").where(close("of_a", "of_b")).select("a", "b"), sets, similarity).checkpoint()
    groups = _components(links).checkpoint()

    placed = (members.select("band", "key").join(groups.select(F.col("node").alias("key"), "component"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    divided = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = placed.join(divided, "band", "left_semi").join(about.select("key", fact.alias("of")), "key").checkpoint()
    x, y = rest.alias("x"), rest.alias("y")
    apart = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & close("x.of", "y.of"))
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    more = _confirmed(apart, sets, similarity).checkpoint()
    if not more.isEmpty():
        groups = _components(links.unionByName(more))

    components = texts.select("digest", "key").join(groups.select(F.col("node").alias("key"), "component"), "key", "left").select(
        "digest", F.coalesce("component", "key").alias("found"))
    return (rows.join(components, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def similar_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate group of every document in ``folder`` by shingles of four
    words, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
