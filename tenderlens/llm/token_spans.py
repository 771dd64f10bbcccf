"""Aligns the tokens that two tokenizers make of the same texts.

One tokenizer works on bytes, the other on sentence pieces with byte fallback.
The bytes that its tokens stand for, one after another, have to spell the text; so
their lengths say where each token ends, also where several share one character.
Positions at which tokens of both end cut a text into groups, and tokens whose
bytes overlap are linked.

No token of either kind crosses from a word into the space after it, so a text
is cut there first and every distinct chunk is aligned once per Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenderlens.session import checkpoint_dir

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SLICE_CHARS = 1 << 22
CACHED_CHUNKS = 500_000
_AT_ONCE = 4096
_chunk_ends = re.compile(r"(?<=\S)(?= )")

_ALIGNED = ("slice long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs binary, holders binary, docs binary, times binary")


def _raw_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable characters mean themselves, the rest follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligned chunks of text, kept while they fit.

    ``number`` gives a chunk's place in ``groups`` (its groups as text, None if
    the tokens don't spell the chunk) and ``sizes`` (tokens of both kinds,
    groups, links); its links are a part of ``pairs``.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        raw, vocabulary = _raw_bytes(), self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(raw[c] for c in token) if all(c in raw for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(k)]]
        self.a_lengths, self.b_lengths = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(self.ids)]
        self.written_lengths = np.array([*map(len, self.written)])
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.empty((0, 4), np.int64)
        self.pairs = np.empty(0, np.int64)

    def learn(self, chunks: Iterable[str]) -> None:
        """Align the chunks that are new."""
        new = set(chunks).difference(self.number)
        joinable = [c for c in new if not c[-1].isspace()]  # the next chunk's space would meet the one at the end
        sizes, pairs = [self.sizes], [self.pairs]
        for k in range(0, len(joinable), _AT_ONCE):
            self._align(joinable[k:k + _AT_ONCE], sizes, pairs)
        for chunk in new:
            if chunk[-1].isspace():
                self._align([chunk], sizes, pairs)
        self.sizes, self.pairs = np.concatenate(sizes), np.concatenate(pairs)

    def _align(self, chunks: list[str], sizes: list[np.ndarray], pairs: list[np.ndarray]) -> None:
        text = " x" + "".join(chunks)  # a known chunk first, so that all others follow a word
        raw = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a = np.array(found.ids)
        b = np.array(self.b.encode(text[1:]))
        if (b"".join(map(self.a_bytes.__getitem__, a.tolist())) != raw
                or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != raw):
            if len(chunks) == 1:
                self._keep(chunks, [None], np.zeros((1, 4), np.int64), sizes)
            else:
                self._align(chunks[:len(chunks) // 2], sizes, pairs)
                self._align(chunks[len(chunks) // 2:], sizes, pairs)
            return
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        marked_a, marked_b = a.copy(), b.copy()  # numbers of an id followed by a comma, a bar or a semicolon
        marked_a[a_cuts - 1] += self.ids
        marked_b[b_cuts - 1] += 2 * self.ids
        in_order = np.empty(len(a) + len(b), np.int64)
        in_order[np.arange(len(a)) + np.append(0, b_cuts)[np.searchsorted(cuts, a_ends)]] = marked_a
        in_order[np.arange(len(b)) + a_cuts[np.searchsorted(cuts, b_ends)]] = marked_b
        written = "".join(map(self.written.__getitem__, in_order.tolist()))

        low = np.searchsorted(b_ends, a_ends - self.a_lengths[a], "right")
        partners = np.searchsorted(b_ends - self.b_lengths[b], a_ends) - low
        links = np.cumsum(partners)
        partner = np.arange(links[-1]) - np.repeat(links - partners - low, partners)
        linked = np.repeat(a, partners) << 32 | b[partner]

        edges = np.cumsum([2, *(len(c.encode()) for c in chunks)])
        i, k, g = (np.searchsorted(x, edges, "right") for x in (a_ends, b_ends, cuts))
        at_link = np.append(0, links)[i]
        at_char = np.append(0, np.cumsum(self.written_lengths[in_order]))[i + k].tolist()
        texts = [written[s:e - 1] for s, e in zip(at_char, at_char[1:])]
        pairs.append(linked[at_link[0]:])
        self._keep(chunks, texts, np.diff(np.stack([i, k, g, at_link], 1), axis=0), sizes)

    def _keep(self, chunks: list[str], texts: list[str | None], counted: np.ndarray, sizes: list[np.ndarray]) -> None:
        self.number.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        self.groups.extend(texts)
        sizes.append(counted)


_aligners: dict[int, Aligner] = {}


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``SLICE_CHARS`` characters."""
    start, chars = 0, 0
    for k, text in enumerate(texts):
        chars += len(text or "")
        if chars >= SLICE_CHARS:
            yield start, k + 1
            start, chars = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _aligned_slice(aligner: Aligner, number: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """One row per document, and one with the links of all: the distinct ``pairs``
    of token ids, for each how many documents hold it, those and how often."""
    chunks = [_chunk_ends.split(" " + t) if t else [] for t in texts]
    if len(aligner.number) > CACHED_CHUNKS:
        aligner.clear()
    aligner.learn(chain.from_iterable(chunks))
    numbers = [[*map(aligner.number.__getitem__, parts)] for parts in chunks]
    groups = [[aligner.groups[k] for k in parts] for parts in numbers]
    numbers = [[] if None in found else parts for parts, found in zip(numbers, groups)]
    texts = ["" if None in found else ";".join(found) for found in groups]

    owner = np.repeat(np.arange(len(numbers)), [*map(len, numbers)])
    chunk = np.fromiter(chain.from_iterable(numbers), np.int64, len(owner))
    sizes = np.zeros((len(numbers), 4), np.int64)
    np.add.at(sizes, owner, aligner.sizes[chunk])
    n = aligner.sizes[chunk, 3]
    starts = np.cumsum(aligner.sizes[:, 3]) - aligner.sizes[:, 3]
    at = np.arange(n.sum()) + np.repeat(starts[chunk] - (np.cumsum(n) - n), n)
    pairs, which = np.unique(aligner.pairs[at], return_inverse=True)
    held, times = np.unique(which * len(numbers) + np.repeat(owner, n), return_counts=True)
    holders = np.bincount(held // max(1, len(numbers)), minlength=len(pairs))

    rows = len(numbers)
    packed = [pa.array([None] * rows + [x.astype(t).tobytes()], pa.binary())
              for x, t in ((pairs, "<i8"), (holders, "<i4"), (held % max(1, rows), "<i4"), (times, "<i4"))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * (rows + 1), pa.int64()), pa.array([*range(rows), None], pa.int32()),
         pa.concat_arrays([ids.cast(pa.int64()), pa.nulls(1, pa.int64())]),
         *(pa.array([*sizes[:, k].tolist(), None], pa.int64()) for k in range(4)), pa.array([*texts, None], pa.string()), *packed],
        ["slice", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "holders", "docs", "times"])


def align_tokens(docs: DataFrame, tokenizers: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every ``text``; ``tokenizers`` is the folder of the two
    vocabulary files, by default the one that TOKENIZER_DIR names.

    The first result has a row per document: ``doc_id``, a unique ``slice`` and
    ``place``, the numbers of tokens, groups and links, and ``groups``, the ids
    of both kinds as in ``a1,a2|b1;a3|b2``. NULL and empty texts, and texts that
    the tokens don't spell exactly, have no tokens. The second result has the
    links of whole slices, for ``link_counts``. Other columns are not read, and
    an empty table gives empty results. Both are written to the checkpoint
    folder once.
    """
    spark, folder = docs.sparkSession, tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECES), "rb") as file:
        pieces = file.read()
    key = hash((byte_level, pieces))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        if key not in _aligners:
            _aligners[key] = Aligner(byte_level, pieces)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _slices(texts):
                yield _aligned_slice(_aligners[key], number, batch.column(0)[start:end], texts[start:end])
                number += 1

    path = f"{checkpoint_dir(spark)}/tokens-{spark.sql('select uuid()').first()[0]}"
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)
     .write.option("compression", "zstd").parquet(path))
    written = spark.read.parquet(path)
    return (written.where("place is not null").drop("pairs", "holders", "docs", "times"),
            written.where("place is null").select("slice", "pairs", "holders", "docs", "times"))


def link_counts(links: DataFrame) -> DataFrame:
    """For each ``slice`` and ``place`` with links: ``count_sum``, the corpus-wide
    counts of its links' id pairs added up, and ``n_best``, its links whose pair
    is the most frequent of its second id, ties included.

    Every slice asks for the counts of its distinct pairs, so no document's
    tokens are shuffled one by one.
    """
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = np.frombuffer(row["pairs"], "<i8")
                owner = np.repeat(np.arange(len(pairs)), np.frombuffer(row["holders"], "<i4"))
                found = np.bincount(owner, np.frombuffer(row["times"], "<i4"), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row["slice"])), pa.array(pairs), pa.array(found)],
                                                 ["slice", "pair", "n"])

    def add_up(asked: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["pair"].to_numpy())
        count, best = answers["count"].to_numpy()[order], answers["best"].to_numpy()[order]
        (row,) = asked.to_pylist()
        owner = np.repeat(np.arange(len(order)), np.frombuffer(row["holders"], "<i4"))
        place, times = np.frombuffer(row["docs"], "<i4"), np.frombuffer(row["times"], "<i4").astype(np.int64)
        sums = np.zeros((2, place.max(initial=-1) + 1), np.int64)
        np.add.at(sums[0], place, times * best[owner])
        np.add.at(sums[1], place, times * count[owner])
        return pa.table({"slice": pa.array(np.full(sums.shape[1], row["slice"])), "place": pa.array(np.arange(sums.shape[1]), pa.int32()),
                         "n_best": sums[0], "count_sum": sums[1]})

    of_slices = links.select("slice", "pairs", "holders", "times").mapInArrow(explode, "slice long, pair long, n long")
    counts = of_slices.groupBy("pair").agg(F.sum("n").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = F.max("count").over(Window.partitionBy(second))  # a window has at most one row per first id
    known = counts.withColumn("best", (F.col("count") == highest).cast("long"))
    answers = of_slices.select("slice", "pair").join(known, "pair")
    return (links.where(F.octet_length("pairs") > 0).groupBy("slice").cogroup(answers.groupBy("slice"))
            .applyInArrow(add_up, "slice long, place int, n_best long, count_sum long"))


def token_alignment(spark, folder: str) -> DataFrame:
    """Tokens, groups and links of every document in ``folder``, with a digest of
    the groups."""
    aligned, links = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (aligned.withColumn("groups_sha256", digest).drop("groups").join(link_counts(links), ["slice", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
