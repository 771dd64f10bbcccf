"""Packaged corpus queries against plain Python, over tables with nulls, repeated rows and repeated keys."""

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tenderlens.llm import mixture, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def counted(rows):
    return Counter(tuple(r) for r in rows)


def test_url_rules(spark, odd):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    want = []
    for page in read(odd, "pages"):
        _, found, rest = (page["url"] or "").partition("://")
        host = re.split(r"[/?#]", rest)[0] if found else ""
        path = re.split(r"[?#]", rest[len(host):])[0] if found else ""
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in rules for h, _, p in [r.partition("/")] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
        want.append((page["page_id"], host, path, max(fits, key=len, default=None)))
    got = url_filter.page_verdicts(spark, odd).collect()
    assert counted(r[:4] for r in map(lambda r: (r["page_id"], r["host"], r["path"], r["rule"]), got)) == counted(want)
    assert all(r["verdict"] == rules.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in got)


def test_counting_rules(spark, odd):
    want = []
    for doc in read(odd, "documents"):
        text = doc["text"] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        want.append((doc["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words)))
    got = quality_rules.quality_rules(spark, odd).collect()
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted([r[n] for n in names] for r in got) == counted(want)
    assert not any(r["kept"] and r["base_failed"] for r in got) and any(r["kept"] for r in got)


def test_mixture_targets(spark, odd):
    docs = [(d["doc_id"], d["source"], len(WORD.findall(d["text"] or ""))) for d in read(odd, "documents")]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:  # sources at their bound leave the rest to the others
        free = {s: left * w / sum(v for t, v in weight.items() if t not in full) for s, w in weight.items() if s not in full}
        over = {s: 2.0 * sizes[s] for s in free if free[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(over.values())
    target = full | free
    got = mixture.source_mix(spark, odd).collect()
    assert counted((r["doc_id"], r["size"], r["source_size"]) for r in got) == counted((i, n, sizes[s]) for i, s, n in docs)
    by_size = {sizes[s]: t for s, t in target.items()}
    assert all(r["target"] == pytest.approx(by_size[r["source_size"]]) for r in got)
    taken = Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
    assert all(abs(taken[n] - t) <= max(0.1 * t, 2000) for n, t in by_size.items())
