"""Logistic regression over hashed word and character n-grams.

Features are computed in parallel; one task then fits the weights from a
bounded sample of labelled rows, so neither texts nor features pass through the
driver. The model is a fixed number of weights, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import plain_text, text_bytes, window_hashes, word_start_hashes

_PACKED = "label double, truth double, held boolean, ids binary, amounts binary"


@dataclass(frozen=True)
class NgramFeatures:
    """Which n-grams of a text count, hashed to ``2 ** bits`` numbers.

    ``presence`` counts an n-gram once per text, whatever its length; otherwise
    each kind of n-gram contributes shares that add up to one. ``plain`` drops
    case and punctuation first; ``starts`` adds the first bytes of each word.
    """

    words: tuple[int, ...] = (1, 2)
    chars: tuple[int, ...] = (4,)
    bits: int = 18
    presence: bool = False
    plain: bool = False
    starts: tuple[int, ...] = ()

    def groups(self, text: bytes, hashes: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Feature numbers of each kind of n-gram, repeats included. ``hashes``
        are the text's word hashes, where the caller has them."""
        drop = np.uint64(64 - self.bits)
        if self.plain:
            text, hashes = plain_text(text), None
        if hashes is None or self.starts:
            hashes, *beginnings = word_start_hashes(text, (None, *self.starts))
            for found in beginnings:
                yield found * np.uint64(0x9E3779B97F4A7C15) >> drop
        for n in self.words:
            yield (window_hashes(hashes, n) + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> drop
        raw = np.frombuffer(text, np.uint8)
        for n in self.chars:
            if len(raw) >= n:
                grams = raw[:len(raw) - n + 1].astype(np.uint32)
                for k in range(1, n):
                    grams *= np.uint32(0x01000193)
                    grams += raw[k:len(raw) - n + 1 + k]
                yield grams * np.uint32(0x9E3779B1) >> np.uint32(32 - self.bits)

    def sparse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Distinct feature numbers of a text and their amounts."""
        found, amounts = [np.empty(0, np.int32)], [np.empty(0, np.float32)]
        for group in self.groups(text):
            ids, counts = np.unique(group, return_counts=True)
            found.append(ids.astype(np.int32))
            amounts.append((np.ones(len(ids)) if self.presence else counts / len(group)).astype(np.float32))
        return np.concatenate(found), np.concatenate(amounts)


@dataclass
class LinearModel:
    """Fitted weights with a calibrated link from score to probability."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, text: bytes, hashes: np.ndarray | None = None) -> float:
        total = self.bias
        for group in self.features.groups(text, hashes):
            if len(group):
                total += float(self.weights[np.unique(group)].sum() if self.features.presence
                               else self.weights[group].mean())
        return total

    def probability(self, text: bytes, hashes: np.ndarray | None = None) -> float:
        return squash(self.slope * self.margin(text, hashes) + self.offset)


def squash(margin):
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))


def fit_weights(ids: np.ndarray, amounts: np.ndarray, lengths: np.ndarray, target: np.ndarray, size: int,
                epochs: int = 30, batch: int = 256, rate: float = 0.1, lasso: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression by mini-batch gradient steps scaled per
    feature. Row ``i`` owns the next ``lengths[i]`` entries of ``ids``;
    ``target`` may hold probabilities. ``lasso`` shrinks weak weights to zero."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    weights, squares = np.zeros(size, np.float32), np.full(size, 1e-8, np.float32)
    bias, bias_square = 0.0, 1e-8
    order = np.random.default_rng(0)
    for _ in range(epochs):
        rows = order.permutation(len(lengths))
        for part in np.array_split(rows, max(1, len(rows) // batch)):
            take = np.concatenate([np.arange(ends[r], ends[r + 1]) for r in part]) if len(part) else part
            owner = np.repeat(np.arange(len(part)), lengths[part])
            x, i = amounts[take], ids[take]
            error = squash(np.bincount(owner, x * weights[i], len(part)) + bias) - target[part]
            slopes = np.bincount(i, x * error[owner], size).astype(np.float32) / len(part)
            squares += slopes * slopes
            steps = rate / np.sqrt(squares)
            weights -= steps * slopes
            if lasso:
                weights = np.sign(weights) * np.maximum(np.abs(weights) - steps * lasso, 0)
            bias_square += error.mean() ** 2
            bias -= rate * error.mean() / bias_square ** 0.5
    return weights.astype(np.float32), float(bias)


def calibrate(margins: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling
    with its smoothed targets), found by Newton's method."""
    positive = target.sum()
    smooth = np.where(target > 0.5, (positive + 1) / (positive + 2), 1 / (len(target) - positive + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = squash(x @ at)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                               x.T @ (p - smooth) + 1e-3 * (at - [1.0, 0.0]))
        at -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 1e-3)), float(at[1])


def _drawn(key: str, share: Column | float) -> Column:
    """Whether a row is in a ``share`` of all, by a hash of its key."""
    return F.xxhash64(F.lit("sample"), F.col(key)) / F.lit(2.0 ** 64) + 0.5 <= share


def bounded_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows chosen by a hash of their key; all when fewer."""
    return rows.where(_drawn(key, min(1.0, at_most / max(1, rows.count()))))


def spread_sample(rows: DataFrame, key: str, group: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows chosen by a hash of their key, equally many of each
    group as far as its size allows; all when fewer. There can be as many groups
    as fit a broadcast table."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("of_group")).checkpoint()
    left, groups, each = at_most, sizes.count(), None
    for size, n in sizes.groupBy("of_group").count().orderBy("of_group").collect():
        if size * groups > left:
            each = left / groups
            break
        left, groups = left - size * n, groups - n  # small groups leave their places to others
    if each is None:
        return rows
    return rows.join(F.broadcast(sizes), group).where(_drawn(key, F.lit(each) / F.col("of_group"))).select(*rows.columns)


def train(rows: DataFrame, text: str, target: Column, features: NgramFeatures, truth: Column | None = None,
          **fitting) -> LinearModel:
    """Fit a calibrated model on a bounded table of texts with a ``target``
    from 0 to 1.

    A fifth of the rows, picked by a hash of the text, calibrates the
    probabilities, against ``truth`` where that differs from ``target``. Without rows of both labels the model answers 0.5.
    """
    held = F.pmod(F.xxhash64(F.lit("calibration"), F.col(text)), F.lit(5)) == 0

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features.sparse(t) for t in text_bytes(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([i.tobytes() for i, _ in found], pa.binary()),
                 pa.array([a.tobytes() for _, a in found], pa.binary())], ["label", "truth", "held", "ids", "amounts"])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, known, held_out, ids, amounts = ([x for b in all_batches for x in b.column(k).to_pylist()]
                                         for all_batches in [list(batches)] for k in range(5))
        order = sorted(range(len(label)), key=lambda r: (ids[r], amounts[r], label[r], known[r]))  # arrival order is chance
        label, known, held_out = (np.array(x, t)[order] for x, t in ((label, float), (known, float), (held_out, bool)))
        lengths = np.array([len(ids[r]) // 4 for r in order], np.int64)
        weights, bias, slope, offset = np.zeros(1 << features.bits, np.float32), 0.0, 1.0, 0.0
        if 0 < label.sum() < len(label):
            every = np.frombuffer(b"".join(ids[r] for r in order), np.int32)
            amount = np.frombuffer(b"".join(amounts[r] for r in order), np.float32)
            owner = np.repeat(np.arange(len(label)), lengths)
            use = ~held_out if 0 < label[~held_out].sum() < (~held_out).sum() else np.ones(len(label), bool)
            weights, bias = fit_weights(every[use[owner]], amount[use[owner]], lengths[use], label[use],
                                        1 << features.bits, **fitting)
            test = held_out if 0 < known[held_out].sum() < held_out.sum() else use
            margins = np.bincount(owner, amount * weights[every], len(label)) + bias
            slope, offset = calibrate(margins[test], known[test])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())] + [
            pa.array([float(v)]) for v in (bias, slope, offset)], ["weights", "bias", "slope", "offset"])

    packed = rows.select(target.cast("double").alias("label"), (target if truth is None else truth).cast("double").alias("truth"),
                         F.coalesce(held, F.lit(False)).alias("held"), text)
    found = (packed.where("label is not null").mapInArrow(pack, _PACKED).repartition(1)
             .mapInArrow(fit, "weights binary, bias double, slope double, offset double").collect())
    row = found[0]
    return LinearModel(features, np.frombuffer(bytes(row["weights"]), np.float32), row["bias"], row["slope"], row["offset"])
