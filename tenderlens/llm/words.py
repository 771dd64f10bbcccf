"""Words of a text and hashes of word windows, computed a whole text at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as UTF-8 bytes; a NULL text has no
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\v\f\r"
PIECE = 1 << 16

_STEP = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_is_space = np.isin(np.arange(256), list(SPACES))
_of_byte = np.array([0 if b in SPACES else xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_up, _down = _powers(_STEP, PIECE), _powers(pow(_STEP, -1, 1 << 64), PIECE)


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow column as UTF-8, empty for NULL."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""


def plain_text(text: bytes) -> bytes:
    """Text with A-Z in lower case and ASCII punctuation as spaces."""
    return text.translate(_PLAIN)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def _piece_hashes(text: bytes, firsts: tuple[int | None, ...]) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    up, down = (_up, _down) if len(raw) <= PIECE else (
        _powers(_STEP, len(raw)), _powers(pow(_STEP, -1, 1 << 64), len(raw)))
    in_word = np.zeros(len(raw) + 2, bool)
    np.logical_not(_is_space[raw], out=in_word[1:-1])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_of_byte[raw] * up[:len(raw)], out=sums[1:])
    return np.stack([mixed((sums[np.minimum(ends, starts + first) if first else ends] - sums[starts]) * down[starts]) for first in firsts])


def word_hashes(text: bytes, first: int | None = None) -> np.ndarray:
    """64-bit hash of each word of a text. With ``first``, only so many bytes of
    each word count."""
    return word_start_hashes(text, (first,))[0]


def word_start_hashes(text: bytes, firsts: tuple[int | None, ...]) -> np.ndarray:
    """Hashes of the first bytes of each word, a row for each of several lengths
    (None: whole words): a polynomial in the bytes, taken for all words at once from
    running sums. Long texts go piece by piece, cut between words."""
    pieces, at = [], 0
    while len(text) - at > PIECE:
        end = max(text.rfind(space, at, at + PIECE) for space in SPACES)
        if end < 0:  # a word longer than a piece
            end = min((k for space in SPACES if (k := text.find(space, at + PIECE)) >= 0), default=len(text))
        pieces.append(_piece_hashes(text[at:end + 1], firsts))
        at = end + 1
    pieces.append(_piece_hashes(text[at:], firsts))
    return np.concatenate(pieces, axis=1) if len(pieces) > 1 else pieces[0]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    rolled, done, block, size = np.zeros(n, np.uint64), 0, hashes, 1  # runs of 1, 2, 4, ... words make up any width
    while True:
        step = np.uint64(pow(_STEP, size, 1 << 64))
        if width & size:
            rolled = rolled * step + block[done:done + n]
            done += size
        if done == width:
            return mixed(rolled)
        block = block[:-size] * step + block[size:]
        size *= 2


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that begins at a marked
    start (``starts`` is a mask over the first words of all windows)."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[:len(starts)] += starts
    edges[width:width + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and for each value its place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place
