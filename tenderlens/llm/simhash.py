"""Near-duplicate groups of documents by SimHash.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints are
linked when at most ``max_bits`` bits differ. To find those pairs by equality,
a fingerprint is cut into just so many segments that in every linked pair one
segment differs by at most one bit; each segment is indexed once per bit with
that bit deleted, equal variants meet in a join, and the join checks the whole
distance. Where many fingerprints share a segment, the other bits are cut as well,
into one part more than bits may differ, and one such part has to be equal too: so
chance meetings stay few however large the corpus, and no link is lost. Groups are
the connected components of the links.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import text_bytes
from tenderlens.operators.graph import connected_components
from tenderlens.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
CROWDED = 64  # fingerprints with an equal segment
SEED = 42
FEW_VARIANTS = 200_000  # crowded variants that every executor can hold
_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number.

    Bit ``k`` is set when it is set in over half of the hashes of the text's
    shingles, repeats included. A text shorter than a shingle is one shingle;
    a text without words has fingerprint zero.
    """
    words = text.lower().split()  # on bytes, this lowers A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    first = max(1, len(words) - shingle_words + 1)
    begins, ends = starts[:first].tolist(), (starts[-first:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, first, _AT_ONCE):
        hashes = np.array([digest(joined[b:e], SEED) for b, e in zip(begins[k:k + _AT_ONCE], ends[k:k + _AT_ONCE])],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > first, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in text_bytes(texts)], pa.int64())

    return compute(text)


def _segments(max_bits: int) -> list[range]:
    """Bits of each segment: with ``max_bits // 2 + 1`` segments, not all of
    them can differ by two bits or more."""
    n = max_bits // 2 + 1
    return [range(64 * k // n, 64 * (k + 1) // n) for k in range(n)]


def _mask(bits: range | list[int]) -> Column:
    value = sum(1 << b for b in bits)
    return F.lit(value - (1 << 64) if value >> 63 else value)


def _variants(value: Column, segment: range) -> list[Column]:
    """The segment's bits in ``value``, once per bit with that bit deleted."""
    return [F.struct(F.lit(bit).alias("deleted"), value.bitwiseAND(_mask([b for b in segment if b != bit])).alias("rest"))
            for bit in segment]


def _parts(segment: range, max_bits: int) -> list[list[int]]:
    """The bits outside ``segment`` in ``max_bits + 1`` parts: one is equal in every linked pair."""
    others, n = [b for b in range(64) if b not in segment], max_bits + 1
    return [others[len(others) * k // n:len(others) * (k + 1) // n] for k in range(n)]


def _crowded_variants(prints: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """Variants of segments that more than ``crowded`` fingerprints share. They are written
    and read back, so that it is known how few or many there are: only few are broadcast."""
    segments, value = _segments(max_bits), F.col("value")
    whole = F.array(*[F.struct(F.lit(k).alias("segment"), F.col("fingerprint").bitwiseAND(_mask(s)).alias("value"))
                      for k, s in enumerate(segments)])
    shared = prints.select(F.inline(whole)).groupBy("segment", "value").count().where(F.col("count") > crowded)
    variants = F.lit(None)
    for k, segment in enumerate(segments):
        variants = F.when(F.col("segment") == k, F.array(*_variants(value, segment))).otherwise(variants)
    path = f"{checkpoint_dir(prints.sparkSession)}/crowded-{uuid.uuid4().hex}"
    shared.select(F.inline(variants)).distinct().withColumn("crowded", F.lit(True)).write.parquet(path)
    found = prints.sparkSession.read.parquet(path)
    return found.hint("broadcast" if found.count() <= FEW_VARIANTS else "merge")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a``, ``b`` of the keys of linked fingerprints, from a table of
    distinct fingerprints with columns ``fingerprint`` and ``key``."""
    segments, fingerprint = _segments(max_bits), F.col("fingerprint")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    parts, once = F.lit(None), F.lit(False)
    for segment in segments:
        # A pair whose segment is equal shares all its variants, and a crowded pair may
        # share several parts; the first of each is enough.
        here, others = (segment[0], segment[-1]), _parts(segment, max_bits)
        parts = F.when(F.col("deleted").between(*here), F.array(*[
            F.struct(F.lit(k).alias("part"), fingerprint.bitwiseAND(_mask(bits)).alias("bits")) for k, bits in enumerate(others)
        ])).otherwise(parts)
        first = (differ.bitwiseAND(_mask(segment)) != 0) | (F.col("a.deleted") == segment[0])
        for k, bits in enumerate(others):
            first &= (F.col("a.part") <= k) | (differ.bitwiseAND(_mask(bits)) != 0)
        once = F.when(F.col("a.deleted").between(*here), first).otherwise(once)
    uncut = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("bits")))
    rows = (prints.select("key", "fingerprint", F.inline(F.array(*[v for s in segments for v in _variants(fingerprint, s)])))
            .join(_crowded_variants(prints, max_bits, crowded), ["deleted", "rest"], "left")
            .select("key", "fingerprint", "deleted", "rest", F.inline(F.when(F.col("crowded"), parts).otherwise(uncut))))
    # Spark's size estimate leaves out that every fingerprint has become many rows, so without
    # the hint it may broadcast them all through the driver.
    equal = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("deleted", "rest", "part", "bits")]
    return (rows.alias("a").join(rows.alias("b").hint("merge"), [*equal, F.col("a.key") < F.col("b.key"), F.bit_count(differ) <= max_bits, once])
            .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row:
    the smallest ``doc_id`` that links lead to, the document's own included.

    NULL and empty texts have fingerprint zero and group like any other; rows
    with a NULL ``doc_id`` keep it and never name a group of others. Other
    columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    first = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("key"))
    links = fingerprint_links(first, max_bits).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = connected_components(links).withColumnRenamed("node", "key")
    named = first.join(groups, "key", "left").select("fingerprint", F.coalesce("component", "key").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of every document in ``folder``."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
