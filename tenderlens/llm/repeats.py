"""Removal of passages that an earlier document already holds.

A passage of ``min_words`` words or more counts as repeated when the same words
also occur in a document with a smaller id. It is found through anchors: each
document is cut into fixed, non-overlapping blocks, half as long as the shortest
passage, so every repeated passage holds a whole block of the other document.
All rolling windows of block length are looked up among the blocks; only around
the hits are windows of full length compared, and hits that overlap join into
maximal repeats.

Documents are handled in groups of a few megabytes and lookups in buckets of
hash values. Both counts follow from the size of the texts, so no task holds
more than one group or bucket, and a group sends each distinct value once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import covered, distinct, window_hashes, word_hashes

MIN_WORDS = 13
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20

_LOOKUP = "bucket long, doc_group long, hashes binary, owners binary"
_ANSWER = "doc_group long, bucket long, found binary"
_ALIGNED, _TWICE = 1, 2


class _Group:
    """Documents of one group in a fixed order."""

    def __init__(self, docs: pa.Table):
        ids, texts = docs.column("doc_id").to_pylist(), docs.column("text").cast(pa.binary()).to_pylist()
        rows = sorted((i is None, i or 0, t or b"") for i, t in zip(ids, texts))
        self.ids = [None if unknown else i for unknown, i, _ in rows]
        self.texts = [t for _, _, t in rows]

    def hashes(self) -> list[np.ndarray]:
        """Word hashes of every document; none for those without an id, which
        neither own nor repeat a passage."""
        return [word_hashes(t if i is not None else b"") for i, t in zip(self.ids, self.texts)]


def _near(starts: np.ndarray, reach: int) -> np.ndarray:
    """Whether a marked start lies among the ``reach`` positions from here on."""
    sums = np.concatenate([[0], np.cumsum(starts)])
    return sums[reach:] > sums[:-reach]


def _lookups(group: int, hashes: np.ndarray, owners: np.ndarray, bits: int) -> pa.Table:
    """One row per bucket of sorted, distinct hashes."""
    top = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    buckets, starts = np.unique(top, return_index=True)
    cuts = [*starts.tolist(), len(hashes)]
    spans = list(zip(cuts, cuts[1:]))
    return pa.table({"bucket": pa.array(buckets, pa.int64()), "doc_group": pa.array([group] * len(spans), pa.int64()),
                     "hashes": pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                     "owners": pa.array([owners[a:b].tobytes() for a, b in spans], pa.binary())})


def _answers(lookups: pa.Table, hash_type, owner_type, judge) -> pa.Table:
    """Tell each group which of its hashes ``judge`` finds in the bucket."""
    packed = [lookups.column(c).to_pylist() for c in ("hashes", "owners")]
    hashes, owners = (np.frombuffer(b"".join(p), t) for p, t in zip(packed, (hash_type, owner_type)))
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    found = np.empty(len(hashes), bool)
    found[order] = judge(owners[order], first, np.diff(np.append(first, len(hashes))))
    ends = np.cumsum([len(p) // np.dtype(hash_type).itemsize for p in packed[0]])
    return pa.table({"doc_group": lookups.column("doc_group"), "bucket": lookups.column("bucket"),
                     "found": pa.array([f.tobytes() for f in np.split(found, ends[:-1])], pa.binary())})


def _found(answers: pa.Table) -> np.ndarray:
    """Answers of all buckets, in the order of the group's sorted hashes."""
    rows = sorted((b, f) for b, f in zip(*(answers.column(c).to_pylist() for c in ("bucket", "found"))) if b >= 0)
    return np.frombuffer(b"".join(f for _, f in rows), bool)


def _by_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash and owner; where in it each distinct hash starts, and how
    many windows have it."""
    order = np.lexsort((owners, hashes))
    _, first, times = np.unique(hashes[order], return_index=True, return_counts=True)
    return order, first, times


def _full_windows(ids: list, words: list, near: list, min_words: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Hashes and owners of the windows marked in ``near``, and which of them
    each document holds."""
    found = [window_hashes(h, min_words)[n] if n.any() else np.empty(0, np.uint64) for h, n in zip(words, near)]
    sizes = [len(f) for f in found]
    ends = np.cumsum(sizes).tolist()
    return (np.concatenate(found), np.repeat(np.array([i or 0 for i in ids], np.int64), sizes),
            list(zip([0, *ends], ends)))


def _shared_block(marks: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    marked = np.bitwise_or.reduceat(marks, first)
    return np.repeat((marked & _ALIGNED > 0) & ((sizes > 1) | (marked & _TWICE > 0)), sizes)


def _earlier_owner(owners: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return owners > np.repeat(np.minimum.reduceat(owners, first), sizes)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``kept_text`` and ``removed`` of every row.

    ``kept_text`` holds the words that no repeated passage covers, joined by one
    space; ``removed`` lists the removed stretches as ``start`` and ``end`` word
    positions (``end`` not included). All is judged on the input texts. Rows
    with a NULL ``doc_id`` stay whole and do not count as earlier documents; a
    NULL or empty text has no words. Rows with the same ``doc_id`` are never
    repeats of each other. Other columns are not read.
    """
    width = (min_words + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, bits = size // GROUP_BYTES + 1, (size // BUCKET_BYTES).bit_length()
    grouped = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("doc_group"), "doc_id", "text")

    reach = min_words - width + 1

    def probe(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        windows = [window_hashes(h, width) for h in _Group(docs).hashes()]
        hashes, which = distinct(np.concatenate(windows))
        marks = np.where(np.bincount(which, minlength=len(hashes)) > 1, _TWICE, 0).astype(np.uint8)
        marks[which[np.concatenate([np.arange(len(w)) % width == 0 for w in windows])]] |= _ALIGNED
        found = _lookups(key[0].as_py(), hashes, marks, bits)
        short = [(np.frombuffer(h, np.uint64) << np.uint64(bits) >> np.uint64(32)).astype(np.uint32).tobytes()
                 for h in found.column("hashes").to_pylist()]  # enough to tell values of one bucket apart
        return found.set_column(2, "hashes", pa.array(short, pa.binary()))

    def compare(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(docs)
        words = group.hashes()
        windows = [window_hashes(h, width) for h in words]
        shared = _found(answers)[distinct(np.concatenate(windows))[1]]
        near = [_near(s, reach) if len(s) >= reach else np.zeros(0, bool)
                for s in np.split(shared, np.cumsum([len(w) for w in windows])[:-1])]
        hashes, owners, _ = _full_windows(group.ids, words, near, min_words)
        number = key[0].as_py()
        note = pa.table([[-1 - number], [number], [np.packbits(np.concatenate(near)).tobytes()], [b""]],
                        schema=_lookups(number, hashes, owners, bits).schema)
        order, first, _ = _by_owner(hashes, owners)
        return pa.concat_tables([note, _lookups(number, hashes[order][first], owners[order][first], bits)])

    def cut(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(docs)
        words = [t.split() for t in group.texts]
        sizes = [max(0, len(w) - min_words + 1) if i is not None else 0 for i, w in zip(group.ids, words)]
        noted = next(f for b, f in zip(*(answers.column(c).to_pylist() for c in ("bucket", "found"))) if b < 0)
        near = np.split(np.unpackbits(np.frombuffer(noted, np.uint8), count=sum(sizes)).astype(bool), np.cumsum(sizes)[:-1])
        hashes, owners, places = _full_windows(
            group.ids, [word_hashes(t) if n.any() else None for t, n in zip(group.texts, near)], near, min_words)
        order, first, times = _by_owner(hashes, owners)
        repeated = np.empty(len(hashes), bool)
        repeated[order] = np.repeat(_found(answers), times) | (owners[order] > np.repeat(owners[order][first], times))
        kept, removed = [], []
        for text, n, (a, b) in zip(words, near, places):
            edges = []
            if a < b:
                n[n] = repeated[a:b]
                gone = covered(n, min_words, len(text))
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8))).tolist()
            left = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)]) for w in text[a:b]] if edges else text
            kept.append(b" ".join(left))
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        return pa.table({
            "doc_id": pa.array(group.ids, docs.schema.field("doc_id").type),
            "n_words": pa.array([len(w) for w in words], pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    def share(lookups: pa.Table) -> pa.Table:
        return _answers(lookups, np.uint32, np.uint8, _shared_block)

    def own(lookups: pa.Table) -> pa.Table:
        if lookups.column("bucket")[0].as_py() < 0:  # a group's note to itself
            return lookups.select(["doc_group", "bucket", "hashes"]).rename_columns(["doc_group", "bucket", "found"])
        return _answers(lookups, np.uint64, np.int64, _earlier_owner)

    by_group = grouped.groupBy("doc_group")
    shared = by_group.applyInArrow(probe, _LOOKUP).groupBy("bucket").applyInArrow(share, _ANSWER)
    repeated = (by_group.cogroup(shared.groupBy("doc_group")).applyInArrow(compare, _LOOKUP)
                .groupBy("bucket").applyInArrow(own, _ANSWER))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return by_group.cogroup(repeated.groupBy("doc_group")).applyInArrow(
        cut, f"doc_id {id_type}, n_words long, kept_text string, removed array<struct<start: long, end: long>>")


def without_repeats(spark, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document in ``folder``."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
