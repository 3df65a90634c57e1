"""Quality measures against a plain count, and thresholds against exact quantiles."""
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifelens.llm.quality import COUNTS, FEW, RATES, SPREADS, judge, measure_texts, quartiles, sketches
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_measures_of_odd_texts(spark):
    # Texts made up for the test.
    odd = ["a b c\na b c\n \n\t\na b c", "x\r\nx\r\nx", "$$ é&é 中文 <b>", "a a a a", "a b a b a", "w " * 300_000, "one\x1ctwo one\x1ctwo"]
    rows = documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"key": "n_words", "row": "measured"})
    out = measure_texts(docs).collect()
    assert len(out) == len(rows) and set(out[0].asDict()) == {"doc_id", "text", "lang", "measured", *COUNTS}
    for r in out:
        assert tuple(r[c] for c in COUNTS) == plain_measures(r.text), r.doc_id


@pytest.fixture(scope="module")
def measured(spark):
    """Invented measures: two languages with words of other lengths, a small source, and a few outliers."""
    rng = random.Random(7)
    rows = []
    for i in range(3 * FEW):
        lang, mean = (("aa", 4.0), ("bb", 9.0), (None, 6.0))[i % 3]
        rows.append((i, lang, "small" if i % 50 == 0 else "large", 1000, int(1000 * rng.gauss(mean, 0.2)), 0, 0, 0))
    rows += [(9001, "aa", "large", 1000, 9000, 0, 0, 0), (9002, "bb", "large", 1000, 4000, 0, 0, 0), (9003, "aa", "small", 1000, 9000, 0, 0, 0)]
    rows += [(9004, "bb", None, 1000, 9000, 2000, 0, 0), (9005, "aa", "large", 49, 200, 0, 0, 0), (9006, "aa", "large", 100, 400, 0, 0, 51), (9007, "aa", "large", 100, 400, 0, 0, 50)]
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def test_each_language_sets_its_own_limits(measured):
    out = {r.doc_id: r for r in judge(measured.withColumn("kept", F.lit("clash")).withColumn("allowed", F.lit(0))).collect()}
    assert len(out) == measured.count() and out[0].allowed == 0
    assert [i for i, r in out.items() if not r.kept] == [9001, 9002, 9003, 9004, 9005, 9006, 9007] and {i for i, r in out.items() if r.base_failed} == {9005, 9006}


def test_sketches_merge_to_near_exact_quartiles(measured):
    whole, parts = sketches(measured), measured.randomSplit([0.3, 0.7], 1)
    merged = sketches(parts[0]).unionByName(sketches(parts[1]))
    got = {r.lang: r.limits for r in quartiles(merged, ["lang"]).collect()}
    assert got == {r.lang: r.limits for r in quartiles(whole, ["lang"]).collect()}
    lengths = [r.word_chars / r.n_words for r in measured.where("lang = 'bb'").collect()]
    q1, q3 = np.quantile(lengths, [0.25, 0.75])
    slack = SPREADS * (q3 - q1) + RATES["word_length"][1]
    assert got["bb"]["word_length"]["low"] == pytest.approx(q1 - slack, abs=0.8)
    assert got["bb"]["word_length"]["high"] == pytest.approx(q3 + slack, abs=0.8)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA + ", source string")
    assert judge(measure_texts(docs)).count() == 0
