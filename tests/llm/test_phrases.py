"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adrecon.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def plain_collocations(rows, least, covered, most):
    counts, sizes = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for length in range(1, 5):
                for i in range(len(words) - length + 1):
                    counts[lang, tuple(words[i : i + length])] += 1
    found = {lang: [] for lang in sizes}
    common = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    for (lang, words), a in common.items():
        inside = any(
            other == lang
            and len(longer) > len(words)
            and 100 * b >= covered * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in common.items()
        )
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        l, r = min(cuts, key=lambda cut: 2000000 * a // sum(cut))
        if not inside:
            found[lang].append((-(2000000 * a // (l + r)), -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)
    }


@pytest.fixture
def texts():
    """Invented texts: few words that often meet, in two languages and none."""
    rng = random.Random(5)
    words = ["ab", "Ab", "c", "é", "É", "d,", "e\x01", "f", "g.", "h\n", "i\t", "new york", "new york city", "\U00010000", "￿"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60))), rng.choice(["en", "de", None])) for i in range(300)]
    return rows + [(300, None, "en"), (301, "", None), (302, "one", "fr"), (303, " \n ", "en"), rows[0], rows[0]]


@pytest.mark.parametrize("per_task", [2_000_000, 40])
def test_equals_plain_count(spark, texts, monkeypatch, per_task):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", per_task)
    found = phrases.find_collocations(spark.createDataFrame(texts, SCHEMA), least=12, most=60)
    assert {tuple(row) for row in found.collect()} == plain_collocations(texts, 12, 80, 60)


def test_empty_table(spark):
    assert phrases.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_parts_are_counts():
    rng = np.random.default_rng(3)
    suffixes = rng.integers(1, 4, (500, 4))
    counts = rng.integers(1, 5, 500)
    found = {tuple(phrase.tolist()): size for phrase, size in phrases.sort_suffixes(suffixes, counts, 20)}
    plain = Counter()
    for suffix, count in zip(suffixes.tolist(), counts.tolist()):
        for length in range(2, 5):
            plain[tuple(suffix[:length])] += count
    assert found == {phrase: size for phrase, size in plain.items() if size >= 20}
