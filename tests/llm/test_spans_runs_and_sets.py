"""Token alignment, periodic runs and MinHash groups against brute force, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tenderlens.llm import minhash, periodic_runs, token_spans
from tests.llm.test_corpus_operators import frame, words


def plain_runs(text, least=12):
    w, runs = text.split(), {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                runs.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def test_runs_match_brute_force():
    rng, texts = random.Random(1), []
    for size in (0, 1, 5, 12, 30, 90, 300):
        for letters in ("a", "ab", "abc", "abcdefgh"):
            texts += ["".join(rng.choice(letters) for _ in range(size)) for _ in range(8)]
    for _ in range(60):  # periods with small changes, side by side
        parts = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 40))) * rng.randrange(1, 7) for _ in range(4)]
        texts.append("".join(parts))
    texts += ["ababaababab" * 3, "a" * 700 + "b" + "a" * 700, "ab" * 300 + "b" + "ab" * 300]
    texts = [" ".join(t) for t in texts]
    want = [plain_runs(t) for t in texts]
    assert [[tuple(r) for r in f.tolist()] for f in periodic_runs.text_runs([t.encode() for t in texts])] == want
    assert [[tuple(r) for r in periodic_runs.text_runs([t.encode()])[0].tolist()] for t in texts] == want


def test_collapsed_texts(spark):
    rows = [(1, "x " + "a b c " * 5 + "y"), (1, "x " + "a b c " * 5 + "y"), (2, None), (3, ""), (4, "é " * 100_000), (None, "one  two\nthree")]
    got = {(r.doc_id, r.periodic.collapsed, len(r.periodic.runs)) for r in periodic_runs.with_runs(frame(spark, rows)).collect()}
    assert got == {(1, "x a b c y", 1), (2, "", 0), (3, "", 0), (4, "é", 1), (None, "one two three", 0)}
    assert periodic_runs.with_runs(frame(spark, rows).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_spans.BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, token_spans.PIECES))


def plain_alignment(a, b, text):
    """Groups and links from whole texts, byte by byte."""
    raw = token_spans._raw_bytes()
    tokens = a.encode(" " + (text or ""), add_special_tokens=False)
    left = [(i, bytes(raw[c] for c in t)) for i, t in zip(tokens.ids, tokens.tokens)]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
             for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (left, right)):
        return "", [], (0, 0)
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (left, right)]
    groups, links = [], []
    both = [0, *sorted(set(ends[0]) & set(ends[1]))]
    for s, e in zip(both, both[1:]):
        groups.append("|".join(",".join(str(i) for (i, _), at in zip(side, at_end) if s < at <= e)
                               for side, at_end in zip((left, right), ends)))
    for (i, t), e in zip(left, ends[0]):
        links += [(i, k) for (k, u), f in zip(right, ends[1]) if e - len(t) < f and f - len(u) < e]
    return ";".join(groups), links, (len(left), len(right))


def test_alignment_matches_whole_texts(spark, tokenizers, monkeypatch):
    rng = random.Random(2)
    odd = ["héllo 日本語 🙂🙂 \n\n  x <s> ½ ﬁ <|endoftext|> </s>", "a▁b", "tail  ", " ", "  lead", "\tx\r\n y  z\n", "ệ꙰ʻʼ  ệ", "12 345,67%", "  　x y",
           "don't can't  'll", "<0x0A> <unk>", "x\x00y", "\x1c a\x1d b", None, "", "é ą̊", "y" * 3000, "𝔘𝔫𝔦 ༼ つ ◕_◕ ༽つ"]
    rows = [(i, t) for i, t in enumerate(odd)] + [(50, words(rng, 80)), (50, words(rng, 80)), (None, "no id")]
    monkeypatch.setattr(token_spans, "SLICE_CHARS", 100)
    monkeypatch.setattr(token_spans, "CACHED_CHUNKS", 20)
    aligned, links = token_spans.align_tokens(frame(spark, rows))
    want = [(i, *plain_alignment(*tokenizers, t)) for i, t in rows]
    count = Counter(link for *_, found, _ in want for link in found)
    best = {}
    for (_, k), n in count.items():
        best[k] = max(best.get(k, 0), n)
    expected = sorted(((i, n_a, n_b, len(g.split(";")) if g else 0, len(found), g, sum(count[x] == best[x[1]] for x in found),
                        sum(count[x] for x in found)) for i, g, found, (n_a, n_b) in want), key=str)
    got = aligned.join(token_spans.link_counts(links), ["slice", "place"], "left").fillna(0, ["n_best", "count_sum"])
    assert sorted(map(tuple, got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()), key=str) == expected
    empty, none = token_spans.align_tokens(frame(spark, rows).limit(0))
    assert empty.count() == 0 and token_spans.link_counts(none).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for n in (4, 40, 4000):
        base = rng.integers(0, 1 << 63, 2 * n, np.uint64)
        found = minhash.signatures([base[:n], base[n // 4:n + n // 4], base[:n]])
        assert (found[0] == found[2]).all() and abs((found[0] == found[1]).mean() - 0.6) < 0.15


def test_parities_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n, changed in ((1, 1), (50, 0), (50, 9), (300, 40), (5000, 3000)):
        a = rng.integers(0, 1 << 63, n, np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, np.uint64)])
        bits = int(np.unpackbits(minhash.parities(a) ^ minhash.parities(b)).sum())
        assert bits <= 2 * changed and (changed > 50 or bits >= 1.5 * changed)


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = words(rng, 120).split()
    rows = [(i, words(rng, rng.choice([3, 8, 60]))) for i in range(40)]
    for i in range(100, 220):  # copies near each other or only near a common one
        copy = list(base)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "word"]) + str(rng.randrange(9))
        rows.append((i, " ".join(copy)))
    chain = words(rng, 100).split()
    for i in range(300, 330):
        chain = chain[4:] + words(rng, 4).split()
        rows.append((i, " ".join(chain)))
    rows += [(400, None), (401, ""), (402, " \n"), (403, "a b"), (404, "A  B"), (405, "a b c d"), (500, rows[3][1]), (500, rows[3][1]), (None, rows[3][1]), (None, "u v w"),
             (600, "y " * 50_000), (600, rows[4][1])]
    sets = []
    for i, t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    keyed = [k for k, (i, _) in enumerate(rows) if i is not None]
    group = {k: k for k in keyed}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for x in keyed:
        for y in keyed:
            both = len(sets[x] & sets[y])
            if x < y and both and 100 * both >= 80 * len(sets[x] | sets[y]):
                group[find(x)] = find(y)
    least = {}
    for k in keyed:
        least[find(k)] = min(least.get(find(k), 1 << 60), rows[k][0])
    want = [(rows[k][0], len(sets[k]), least[find(k)]) for k in keyed]
    want += [(None, len(sets[-4]), 3), (None, 1, None)]
    got = minhash.near_duplicates(frame(spark, rows), shingle_words=4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert minhash.near_duplicates(frame(spark, rows).limit(0)).count() == 0
