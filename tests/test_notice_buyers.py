"""Buyers named in notices against comparing all names, and small report fixes."""

import csv
import glob
import re

from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.operators import entities
from tenderlens.plans import jobs, report
from tenderlens.sources.tables import Store


def plain(name):
    return re.sub("[^a-z0-9]", "", "".join(dict(vocab.LATIN_LETTERS).get(c, c) for c in name.lower()))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def closest(names, known):
    known = sorted({(k, plain(k)) for k in known})
    for name in {n for n in names if n and plain(n)}:
        p, best = plain(name), (3, None)
        for k, q in known:
            if abs(len(p) - len(q)) <= 2 and re.sub(r"\D", "", p) == re.sub(r"\D", "", q):
                best = min(best, (distance(p, q), k), key=lambda b: b[0])
        yield (name, best[1], best[0]) if best[0] <= 2 else (name, None, None)


def test_buyers_equal_comparing_all(spark, tiny):
    s = Store(spark, tiny)
    want = set(closest([r.buyer_name for r in s.deal_notices.collect()], [r.customer_name for r in s.tender_results.collect()]))
    assert {0, 1, 2} <= {w[2] for w in want}
    assert {tuple(r) for r in jobs.match_notice_buyers(spark, tiny).collect()} == want


def test_short_and_shifted_names(spark):
    known = ["Ab", "", "12-maktab", "13-maktab", "qurilish boshqarmasi", "Щёлк", "ъ"]
    names = ["b", "abcd", "12 мактаб", "13maktabb", "xxqurilishboshqarmasi", "quriliboshqarmasi", "qurilishboshqarmasixyz", "shyolk", None, " ", "a1", "ab", "ab"]
    got = entities.match_notice_buyers(spark.createDataFrame([(n,) for n in names], "buyer_name string"),
                                       spark.createDataFrame([(k,) for k in known], "customer_name string"))
    assert {tuple(r) for r in got.collect()} == set(closest(names, known))


def test_levels_and_column_names_with_dots(spark, tmp_path):
    rows = spark.createDataFrame([(0.5,), (1.0,), (2.0,), (None,)], "potential double")
    assert sorted(r.recommendation_level for r in report.flag_report_rows(rows).collect()) == [0, 0, 1, 2]
    report._write_table(spark.range(1).select(F.col("id").alias("A. B. `C` MChJ")), f"{tmp_path}/t", "csv")
    written = [row for path in glob.glob(f"{tmp_path}/t/*.csv") for row in csv.reader(open(path))]
    assert sorted(written)[::len(written) - 1] == [["0"], ["A. B. `C` MChJ"]]
