"""Finds stretches of text that repeat themselves with a fixed period.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that holds the period at least twice and can't be extended. Runs are found
by internal pattern matching: each block of 2, 4, 8, ... words asks a wavelet tree
over the suffix array for its next occurrences in the neighbouring window. Where
occurrences overlap, they form a progression, which is taken as a whole. Every
distance is a candidate period, extended to both sides as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import covered, text_bytes, window_hashes, word_hashes

MIN_WORDS = 12
SLICE_WORDS = 1 << 18
_SCHEMA = "struct<runs array<struct<start long, length long, period long>>, collapsed string>"


class _Suffixes:
    """Suffix array of a sequence whose last element is unique.

    ``ranks[k][i]`` is the place in the suffix array of the first suffix that
    begins with the same ``2 ** k`` elements as suffix ``i``.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.n = n = len(values)
        self.ranks, keys, width = [], values.astype(np.int64), 1
        while True:
            self.order = np.argsort(keys)
            ordered = keys[self.order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            rank = np.empty(n, np.int64)
            rank[self.order] = np.repeat(first, np.diff(np.append(first, n)))
            self.ranks.append(rank.astype(np.int32))
            if len(first) == n:
                break
            following = np.zeros(n, np.int64)
            following[:max(0, n - width)] = rank[width:] + 1
            keys, width = rank * (n + 1) + following, 2 * width
        # A wavelet tree, bit by bit from the highest: zeros before each place, and all zeros.
        self.levels, at = [], self.order
        for bit in reversed(range(max(1, int(n - 1).bit_length()))):
            zero = (at >> bit & 1) == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32), int(zero.sum())))
            at = np.concatenate([at[zero], at[~zero]])

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """Elements that agree from different places ``i`` and ``j`` on, or before them."""
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.ranks))):
            if back:
                a, b = i - total - (1 << k), j - total - (1 << k)
                same = (a >= 0) & (b >= 0)
                a, b = np.maximum(a, 0), np.maximum(b, 0)
            else:
                a, b = i + total, j + total
                same = True
            total += ((self.ranks[k][a] == self.ranks[k][b]) & same).astype(np.int64) << k
        return total

    def _below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many suffixes in a range of the suffix array start before ``limit``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = (limit >> bit & 1) == 1
            found += np.where(one, z_high - z_low, 0)
            low = np.where(one, all_zeros + low - z_low, z_low)
            high = np.where(one, all_zeros + high - z_high, z_high)
        return found

    def _at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Start of the suffix with so many others of the range before it; ``n`` if there is none."""
        missing, value = rank >= high - low, np.zeros(len(low), np.int64)
        low, high = np.where(missing, 0, low), np.where(missing, self.n, high)
        rank = np.where(missing, 0, rank)
        for bit, zeros, all_zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = rank >= z_high - z_low
            rank = np.where(one, rank - (z_high - z_low), rank)
            value += one.astype(np.int64) << bit
            low = np.where(one, all_zeros + low - z_low, z_low)
            high = np.where(one, all_zeros + high - z_high, z_high)
        return np.where(missing, self.n, value)

    def next_two(self, low: np.ndarray, high: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range's first two suffixes that begin at ``start`` or later."""
        before = self._below(low, high, np.minimum(start, self.n - 1))
        return self._at_rank(low, high, before), self._at_rank(low, high, before + 1)


def _candidates(found: _Suffixes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``2 ** k`` words and their later occurrences at distances that no
    other block size looks after."""
    size = 1 << k
    block = np.arange(0, found.n - size, size)
    low = found.ranks[k][block].astype(np.int64)
    count = np.bincount(found.ranks[k], minlength=found.n)
    repeated = count[low] > 1
    block, low = block[repeated], low[repeated]
    high = low + count[low]
    nearest, last = (1 if k == 1 else 2 * size - 1), 4 * size - 2
    start = block + nearest
    if k > 1:  # occurrences in the block's own progression repeat a shorter period
        following, _ = found.next_two(low, high, block + 1)
        own = np.flatnonzero(following - block <= size // 2)
        end = following[own] + found.common(block[own], following[own])
        start[own] = np.maximum(start[own], end - size + 1)
    pairs = []
    while len(block):
        first, second = found.next_two(low, high, start)
        near = (first < found.n) & (first <= block + last)
        block, low, high, first, second = (x[near] for x in (block, low, high, first, second))
        step = second - first
        dense = np.flatnonzero(step <= size // 2)  # two that overlap begin a progression
        n, start = np.ones(len(block), np.int64), first + 1
        end = second[dense] + found.common(first[dense], second[dense])
        n[dense] = (np.minimum(end - size, block[dense] + last) - first[dense]) // step[dense] + 1
        start[dense] = end - size + 1
        turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs.append((np.repeat(block, n), np.repeat(first, n) + turn * np.repeat(step, n)))
    return tuple(np.concatenate([p[side] for p in pairs] or [np.empty(0, np.int64)]) for side in (0, 1))


def find_runs(values: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``min_words``
    (6 or more) elements; the last element has to be unique."""
    found, runs = _Suffixes(values), [np.empty((0, 3), np.int64)]
    for k in range(1, len(found.ranks)):
        i, j = _candidates(found, k)
        left, right = found.common(i, j, back=True), found.common(i, j)
        start, length, period = i - left, left + right + j - i, j - i
        long = (length >= 2 * period) & (length >= min_words)
        runs.append(np.stack([start, length, period], 1)[long])
    runs = np.concatenate(runs)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)  # multiples of a period cover the same stretch
    return runs[new]


def _suspect(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches begin and end that may hold runs: in a run, every word lies in
    ``min_words // 2`` words that the text repeats."""
    hashes, width = word_hashes(text), min_words // 2
    windows = window_hashes(hashes, width)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(covered(again, width, len(hashes)), prepend=False, append=False)) if len(windows) else order
    long = edges[1::2] - edges[::2] >= min_words
    return edges[::2][long], edges[1::2][long]


def text_runs(texts: list[bytes], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Runs of each text, by start and period."""
    parts, owners, starts, at, numbers = [], [], [], 0, {}
    for owner, text in enumerate(texts):
        begins, ends = _suspect(text, min_words)
        words = text.split() if len(begins) else []
        for begin, end in zip(begins.tolist(), ends.tolist()):
            parts.append([numbers.setdefault(w, len(numbers)) for w in words[begin:end]])
            parts.append([-1 - len(starts)])  # no run leads over the end of a stretch
            owners.append(owner)
            starts.append((at, begin))
            at += end - begin + 1
    if not starts:
        return [np.empty((0, 3), np.int64)] * len(texts)
    runs = find_runs(np.fromiter((v for p in parts for v in p), np.int64, at), min_words)
    place, first = np.array(starts).T
    which = np.searchsorted(place, runs[:, 0], "right") - 1
    runs[:, 0] += (first - place)[which]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], np.array(owners)[which]))]
    return np.split(runs, np.searchsorted(np.sort(np.array(owners)[which]), np.arange(1, len(texts))))


def collapse(text: bytes, runs: np.ndarray) -> str:
    """The text's words, joined by single spaces, with one period left of each run."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, dropped in zip(words, np.cumsum(edges)) if not dropped]
    return b" ".join(words).decode()


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """``runs`` of a text (``start`` as a word number from 0, ``length`` and smallest
    ``period`` in words, by start and period) and ``collapsed``, the text with one
    period left of each. NULL and empty texts have none, and collapse to ''."""

    @F.arrow_udf(_SCHEMA)
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed, part = [], [], []

        def finish() -> None:
            for t, found in zip(part, text_runs(part, min_words)):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                collapsed.append(collapse(t, found))
            part.clear()

        size = 0
        for t in text_bytes(texts):
            part.append(t)
            size += len(t)
            if size > 8 * SLICE_WORDS:
                finish()
                size = 0
        finish()
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return find(text)


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``periodic`` with the runs of each document's ``text``; all rows and
    other columns stay as they are, also repeated rows and an empty table."""
    return docs.withColumn("periodic", periodic_runs(F.col("text"), min_words))
