import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adrecon.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts for the tests.
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a b c a b c",
    "a b c d a b c e a b",
    "x x x x x x",
    "same line\nother\nsame line\n \nsame line\n",
    "## $5 & <b> | 100% * fine",
    "non breaking café \U0001f600 été",
    "word " * 5000 + "end",
    " ".join("w%d" % i for i in range(70)),
    " ".join("w%d" % (i % 40) for i in range(70)),
]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_measures_match_plain_python(docs):
    for row in quality.add_measures(docs).collect():
        assert {name: row[name] for name in quality.MEASURES} == expected(row["text"]), row["doc_id"]


def test_cascade_keeps_what_every_rule_keeps_in_any_order(docs):
    rules = list(quality.RULES)
    measured = quality.measure_text(F.col("text"))
    rejected = [quality.first_rejection(measured, order).isNull() for order in (rules, rules[::-1])]
    for row in docs.select("doc_id", *rejected).collect():
        assert row[1] == row[2]
    assert {row["doc_id"] for row in quality.keep_good(docs).collect()} == {11}


def test_rejecting_rule_runs_before_one_that_rejects_nothing(spark):
    docs = spark.createDataFrame([("too short",)] * 200, "text string")
    assert quality.order_rules(docs)[0] == "too_short"


def test_empty_table(spark, docs):
    assert quality.keep_good(docs.where("false")).count() == 0
