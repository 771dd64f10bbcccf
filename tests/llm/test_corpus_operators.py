"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tenderlens.llm import (chat, cotraining, decontamination, linear, mixture, personal_data, quality_rules, repeats,
                            simhash, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size string"


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") + rng.choice("klmnop") + rng.choice("rstuvw") for _ in range(n))


def frame(spark, texts, sources=("a", "b", None)):
    """Documents with odd columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, sources[k % len(sources)], None, "x", None) for k, (i, t) in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = words(rng, 30)
    rows = [(i, words(rng, rng.choice([1, 5, 13, 40, 300]))) for i in range(60)]
    rows += [(100 + i, f"{words(rng, 9)}\n{shared} {words(rng, 7)}") for i in range(12)]
    rows += [(200, rows[5][1]), (201, rows[5][1].upper()), (202, None), (203, ""), (204, " \t\n"), (205, "a b " * 50), (206, "y" * 200_000)]
    return rows


def test_repeats_match_brute_force(spark, texts, monkeypatch):
    owner = {}
    split = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            owner.setdefault(tuple(split[i][k:k + 13]), i)
    want = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 12) if owner[tuple(w[k:k + 13])] < i for j in range(13)}
        want[i] = (len(w), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    for size in (1 << 23, 1 << 11):  # one group, and many groups and buckets
        monkeypatch.setattr(repeats, "GROUP_BYTES", size)
        monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
        got = {r.doc_id: (r.n_words, r.kept_text) for r in repeats.remove_repeats(frame(spark, texts)).collect()}
        assert got == want


def test_repeats_keep_rows_without_id(spark):
    rows = frame(spark, [(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e")])
    got = repeats.remove_repeats(rows, min_words=3).collect()
    assert sorted(r.kept_text for r in got) == ["a b c d e"] * 3
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, texts):
    near = texts + [(300 + k, texts[9][1] + " " + w) for k, w in enumerate("uvwxyz")]
    prints = {i: simhash.text_fingerprint((t or "").encode()) for i, t in near}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, near)).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(frame(spark, near).limit(0)).count() == 0


def test_links_in_crowded_segments_match_brute_force(spark):
    rng = random.Random(13)
    prints = {rng.getrandbits(20) | rng.choice([5, 7]) << 60 for _ in range(300)}  # all share a segment, or differ there by a bit
    for p in list(prints)[:60]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(63), 4)))
        prints.add(p ^ sum(1 << b for b in rng.sample(range(63), 5)))
    prints = sorted(prints)
    rows = spark.createDataFrame(list(enumerate(prints)), "key long, fingerprint long")
    want = [(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 4]
    for crowded in (0, 20, 10**6):
        got = {tuple(r) for r in simhash.fingerprint_links(rows, crowded=crowded).collect()}
        assert sorted(got) == sorted(want)


def test_fingerprints_in_many_rows_are_not_broadcast(spark):
    prints = spark.range(300).select(F.col("id").alias("key"), F.xxhash64("id").alias("fingerprint"))
    plan = simhash.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_only_few_crowded_variants_are_broadcast(spark, monkeypatch):
    prints = spark.range(300).select(F.col("id").alias("key"), F.xxhash64("id").alias("fingerprint"))
    monkeypatch.setattr(simhash, "FEW_VARIANTS", 100)
    plan = simhash.fingerprint_links(prints, crowded=0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan


def test_text_counts():
    text = b"one two three four five six\n\none two three four five six\n# | x"
    assert quality_rules.text_counts(text, text.split(), quality_rules.word_hashes(text)) == (15, 47, 2, 1, 12)


def test_quality_learns_junk(spark):
    rng = random.Random(5)
    good = [(i, words(rng, 60)) for i in range(120)]
    junk = [(i, " ".join(w + "###" for w in words(rng, 60).split())) for i in range(120, 240)]
    docs = frame(spark, good + junk + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)] + [(1, None)], "doc_id long, quality int")
    verdicts = quality_rules.judge_quality(docs, quality_rules.learn_quality(docs, labels))
    assert verdicts.columns == docs.columns + ["quality_verdict"]
    kept = {r.doc_id for r in verdicts.where("quality_verdict.kept").collect()}
    assert len(kept & set(range(120))) >= 115 and not kept - set(range(120))
    classes = cotraining.classify_quality(docs, cotraining.co_train(docs, labels, rounds=1))
    good_ones = {r.doc_id for r in classes.where("good").collect()}
    assert len(good_ones & set(range(120))) >= 110 and len(good_ones & set(range(120, 240))) <= 10
    assert quality_rules.learn_quality(docs, labels.limit(0)).probability(b"x y") == 0.5


def test_views_teach_each_other_about_small_sources(spark, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, words(rng, 20) + (" fine" if i % 2 else " junk") * 9, "ab"[i % 2], "rare" if i >= 1990 else "big",
                                   rng.randrange(50, 5000)) for i in range(2000)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    pages, fit = [], cotraining.train

    def spy(rows, text, *rest, **fitting):
        pages.append([r.page for r in rows.select("page").collect()])
        return fit(rows, text, *rest, **fitting)

    monkeypatch.setattr(cotraining, "train", spy)
    monkeypatch.setattr(cotraining, "POOL_ROWS", 60)
    cotraining.co_train(docs, labels, rounds=1)
    assert all(len(p) == 600 for p in pages[:2])
    assert all(600 < len(p) < 700 and sum("source=rare" in x for x in p) >= 5 for p in pages[2:])


def test_sample_of_a_tiny_share_is_not_empty(spark):
    assert 0 < linear.bounded_sample(spark.range(10_000_000), "id", 8).count() < 30
    assert linear.bounded_sample(spark.range(1000), "id", 1000).count() == 1000


def test_toxicity_finds_terms(spark):
    rng = random.Random(7)  # "zzgrr" stands for an insult here
    rows = [(i, words(rng, 50) + (" zzgrr, zzgrrs" if i % 4 == 0 else "")) for i in range(400)]
    docs = frame(spark, rows + [(900, None)]).select("doc_id", "text")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    wrong = [r.doc_id for r in scored if 200 <= r.doc_id < 900 and (r.score >= 0.5) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 4 and all(0 <= r.score <= 1 for r in scored)


def test_toxicity_lists_terms_too_rare_for_the_training_sample(spark, monkeypatch):
    rng = random.Random(8)  # made-up texts; every eighth holds one of 20 pairs of invented insults
    docs = spark.createDataFrame([(i, words(rng, 20) + (f" zq{i // 8 % 20:02}x vj{i // 8 % 20:02}x" if i % 8 == 0 else ""))
                                  for i in range(1000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    taught = []
    monkeypatch.setattr(toxicity, "train", lambda rows, *_, **__: taught.extend(rows.collect()))
    toxicity.learn_toxicity(docs, labels, training_rows=200)
    assert 100 < len(taught) < 300 and sum(r.toxic for r in taught) > 5
    assert all((r.posterior > 0.5) == (r.toxic == 1) for r in taught)


def test_benchmark_copies_exact_and_edited(spark):
    rng = random.Random(11)
    items = [(k, words(rng, 40)) for k in range(5)] + [(None, "a b c"), (9, None), (8, "q1 q2")]
    edited = items[1][1].split()
    edited[7], edited[20:21], edited[31] = "new", [], "word"
    docs = [(i, words(rng, 200)) for i in range(40)]
    docs += [(50, f"{words(rng, 90)} {items[0][1].upper()}! {words(rng, 50)}"), (51, f"{words(rng, 30)} {' '.join(edited)}"),
             (52, None), (53, "see q1, q2."), (50, f"{items[0][1]}")]
    got = decontamination.benchmark_copies(frame(spark, docs), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(50, 0), (51, 1), (53, 8)}
    assert next(r.score for r in got if r.doc_id == 50) == 1.0


def test_mix_meets_targets(spark, texts, monkeypatch):
    monkeypatch.setattr(mixture, "_ROWS_AT_ONCE", 10)
    rows = frame(spark, texts * 2)
    got = mixture.mix(rows, block_words=16).collect()
    assert len(got) == 2 * len(texts) and all(r.taken <= 2 * r.size for r in got)
    assert sum(r.size for r in got) == 2 * sum(len((t or "").encode().split()) for _, t in texts)
    taken = {}
    for r in got:
        assert r.taken == sum(s.end - s.start for s in r.spans or [])
        assert all(0 <= s.start < s.end <= r.size for s in r.spans or [])
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(target - words) <= 1 for target, words in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixture.mix(rows, block_words=16).collect()))
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, size long")
    # 300 words by weights 3, 1, 2: "a" stops at 20, the other 280 split 1 to 2, NULL stops at 180.
    assert {r.source: r.target for r in mixture.source_targets(sizes).collect()} == {"a": 20.0, "b": 100.0, None: 180.0}


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 97):
        got = spark.range(n).select(mixture.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_surrogates_are_distinct_and_consistent(spark):
    people = "Mr. John Smith met Mrs. Anna Lee; Mr. John Smith left."  # all personal data here is made up
    rows = [(1, people), (2, None), (3, "v4.0.1 costs 100-200"), (4, "a.1@x.org A.1@X.ORG +1 (017) 555-7713 or 017-555-7713")]
    rows += [(10 + k, f"{a}@mail.net 10.0.0.{k}") for k, a in enumerate("abcdefghijklmnopqrst")]
    got = {r.doc_id: r.text for r in personal_data.replace_personal_data(frame(spark, rows), "k").collect()}
    assert got[2] is None and got[3] == rows[2][1]
    names = re.findall(r"Mrs?\. \w+ \w+", got[1])
    assert names[0] == names[2] != names[1] and not set(names) & set(re.findall(r"Mrs?\. \w+ \w+", people))
    emails = re.findall(r"\S+@\S+", got[4])
    assert emails[0] == emails[1].lower() and emails[1].isupper()
    made = [got[10 + k].split()[0] for k in range(20)]
    assert len(set(made)) == 20 and not set(made) & {r[1].split()[0] for r in rows[4:]}


def test_people_stay_one_person_in_all_forms(spark):
    # All personal data here is made up.
    rows = [(1, "Mr. John Smith came. Mr. Smith left, then John Smith and Smith called. Smithson stayed."), (2, "Ms. McDonald, Ms. Smith-Jones and Mr. J. Smith"),
            (3, "+44 20 7946 0958, +998 90 123-45-67, 3782 822463 10005, 378282246310005, +7 912 345-67-89"), (4, "Г-н Иван Петров и Петров. Г-жа Петрова"), (5, "")]
    got = {r.doc_id: r.text for r in personal_data.replace_personal_data(frame(spark, rows + rows[1:2]), "k").collect()}
    given, family = re.match(r"Mr\. (\w+) (\w+) came", got[1]).groups()
    assert got[1] == f"Mr. {given} {family} came. Mr. {family} left, then {given} {family} and {family} called. Smithson stayed."
    assert {given, family}.isdisjoint({"John", "Smith"})
    assert re.fullmatch(r"Ms\. (\w+), Ms\. (\w+) and Mr\. J\. " + family, got[2]) and not re.search("Donald|Jones|Smith", got[2])
    for old, new in zip(rows[2][1].split(", "), got[3].split(", ")):
        assert old != new and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new)
    assert re.fullmatch(r"Г-н (\w+) (\w+) и \2\. Г-жа (\w+)", got[4]) and "Петров" not in got[4] and got[5] == ""
    assert personal_data.replace_personal_data(frame(spark, rows).limit(0), "k").count() == 0


def test_common_phrases_are_no_benchmark_copies(spark):
    rng = random.Random(12)
    item = words(rng, 30).split()
    items = spark.createDataFrame([(1, "what is the capital of France"), (2, " ".join(item))], "item_id int, text string")
    docs = [(1, "we know that what is the point of this long text about cats"), (2, "Tell me: what is the capital of France?"),
            (3, f"{words(rng, 2000)} {' '.join(item[:9] + ['new'] + item[10:])}"), (4, " ".join(item[:7]))]
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_copies(frame(spark, docs), items).collect()} == {(2, 1), (3, 2)}
    assert decontamination.benchmark_copies(frame(spark, docs).limit(0), items).count() == 0


def test_url_rules(spark):
    urls = ["http://A.Net/x?y", "https://m.example.net/en/1", "https://example.com/de/1#a", "ftp://q.org/fr/", "no url", None,
            "http://x.net", "http://notnet/x", "http://example.com/q?a=http://b.net/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(rows).collect()}
    assert got == {0: ("a.net", "/x", "net/"), 1: ("m.example.net", "/en/1", "example.net/en/"),
                   2: ("example.com", "/de/1", "example.com/de/"), 3: ("q.org", "/fr/", "org/fr/"), 4: ("", "", None), 5: ("", "", None),
                   6: ("x.net", "", None), 7: ("notnet", "/x", None), 8: ("example.com", "/q", None)}
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def test_chats_are_legal_and_split_alike(spark):
    rng = random.Random(2)  # made-up turns with odd roles
    rows = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "assistant", "system", "tool", None]), f"t{t}")
            for c in range(12) for t in range(rng.randrange(1, 9))] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    whole = {r.conv_id: r.text for r in chat.format_chats(turns.where("turn is not null")).collect()}
    for text in whole.values():
        roles = re.findall(r"<\|(system|user|assistant)\|>", text)
        turns_only = roles[1:] if roles[0] == "system" else roles
        assert turns_only == ["user", "assistant"] * (len(turns_only) // 2) + ["user"] * (len(turns_only) % 2)
    parts = {}
    for r in sorted(chat.format_chats(turns.where("turn is not null"), 2).collect()):
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.text
    cost = lambda text: text.count("<|")
    assert {c: re.findall(r"t\d", t) for c, t in parts.items()} == {c: re.findall(r"t\d", t) for c, t in whole.items()}
    assert {c: cost(t) for c, t in parts.items()} == {c: cost(t) for c, t in whole.items()}
    assert {r.conv_id for r in chat.format_chats(turns).collect()} == set(range(12))


def test_repairs_cost_the_least(spark):
    rng = random.Random(9)  # made-up turns with odd roles
    chats = {c: [rng.choice(["user", "assistant", "system", "tool"]) for _ in range(rng.randrange(1, 5))] for c in range(40)}

    def legal(roles):
        turns = roles[roles[:1] == ["system"]:]
        return all(r == ("user", "assistant")[k % 2] for k, r in enumerate(turns))

    def least(roles):
        """Every choice of a role, of joining the turn before and of an empty turn in front."""
        best = math.inf
        for new in itertools.product(["system", "user", "assistant"], repeat=len(roles)):
            for how in itertools.product(["plain", "join", "system", "user", "assistant"], repeat=len(roles)):
                chat_roles, cost = [], 0.0
                for old, role, way in zip(roles, new, how):
                    cost += chat.RELABEL * (old != role) + chat.MERGE * (way == "join") + chat.INSERT * (way not in ("plain", "join"))
                    if way == "join":
                        if chat_roles[-1:] != [role]:
                            cost = math.inf
                        continue
                    chat_roles += [role] if way == "plain" else [way, role]
                if cost < best and legal(chat_roles):
                    best = cost
        return best

    turns = spark.createDataFrame([(c, k, r, f"t{k}") for c, roles in chats.items() for k, r in enumerate(roles)],
                                  "conv_id int, turn int, role string, text string")
    for segment in (2, 512):
        paid = dict.fromkeys(chats, 0.0)
        for r in chat.format_chats(turns, segment).collect():
            paid[r.conv_id] += chat.MERGE * r.joined + chat.RELABEL * r.relabelled + chat.INSERT * r.inserted
        assert paid == {c: least(roles) for c, roles in chats.items()}


def test_chats_of_odd_rows(spark):
    rows = [(1, 1, "user", None), (1, 2, "assistant", "y" * 300_000), (2, 1, "user", "a"), (2, 1, "user", "a")]  # made-up turns
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, part string")
    got = {r.conv_id: r.text for r in chat.format_chats(turns).collect()}
    assert got == {1: "<|user|>\n<|end|>\n<|assistant|>\n" + "y" * 300_000 + "<|end|>\n", 2: "<|user|>\na<|end|>\n"}
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(14)
    item = words(rng, 40)
    good = [(i, words(rng, 80)) for i in range(60)]
    odd = [(100, good[0][1]), (101, f"{words(rng, 60)} {item}"), (102, None), (103, ""), (104, good[1][1].split()[0] + " " + "spam " * 90)]
    frame(spark, good + odd, sources=("a",)).write.parquet(f"{tmp_path}/some/documents.parquet")
    frame(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    for folder in ("some", "none"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    mixed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert sorted((r.doc_id, r.text) for r in mixed) == good and all(r.n_chars == len(r.text) and r.taken for r in mixed)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_stages_treat_rows_without_id_or_with_equal_ids_as_documents(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d, item = (words(rng, 80) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def after(stage, *rows):
        docs = frame(spark, rows, sources=("a",))
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    rows = [(None, a), (None, b), (1, c), (1, d)]
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.unseen_by_benchmarks, corpus_pipeline.without_personal_data,
                  corpus_pipeline.weighted_mix):
        assert after(stage, *rows) == sorted(rows, key=str)
    assert after(corpus_pipeline.one_of_each, (None, a), (None, a), (2, b), (None, b), (2, b), (1, b)) == [(1, b), (None, a)]
    assert after(corpus_pipeline.unseen_by_benchmarks, (None, item), (None, a), (1, item), (1, b)) == [(1, b), (None, a)]
