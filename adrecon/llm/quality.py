"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a plain expression over the text.  A small sample tells how
long each rule takes and how many documents it rejects; the rule with most
rejections per second runs first, and a document that one rule rejects is
not shown to the later, dearer ones.  The order changes the time taken, never
the verdict.
"""

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.columns import WORD, let, word_count, words

SYMBOLS = r"[#*$%&|<>]"
SAMPLE_ROWS = 1000


def word_chars(text: Column) -> Column:
    """Characters that belong to words."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def line_count(text: Column) -> Column:
    """Lines with a word."""
    return F.size(_lines(text))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _repeated_positions(hashes: Column) -> Column:
    """Number of words covered by three-word windows whose hash recurs."""

    def covered(windows: Column) -> Column:
        twins = F.filter(
            windows,
            lambda window, i: F.coalesce(F.get(windows, i - 1)["hash"] == window["hash"], F.lit(False))
            | F.coalesce(F.get(windows, i + 1)["hash"] == window["hash"], F.lit(False)),
        )
        spans = F.transform(twins, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    placed = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at")))
    return let(F.sort_array(placed), covered)


def repeated_words(text: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the
    text, the first occurrence included."""

    def hashes(found: Column) -> Column:
        return F.transform(
            F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)),
        )

    def count(windows: Column) -> Column:
        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, F.lit(0)).otherwise(_repeated_positions(windows))

    return let(words(text), lambda found: let(hashes(found), count))


MEASURES = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_lines": line_count,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
}

Measure = Callable[[str], Column]

# Each rule says which documents to reject, from measures looked up by name.
BASE_RULES: dict[str, Callable[[Measure], Column]] = {
    "too_short": lambda m: m("n_words") < 50,
    "repeats_itself": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
}
RULES = BASE_RULES | {
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word_length": lambda m: ~m("word_chars").between(2 * m("n_words"), 15 * m("n_words")),
    "repeated_lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
}


def measure_text(text: Column) -> Measure:
    """Measures computed from the text where a rule asks for them."""
    filled = F.coalesce(text, F.lit(""))
    return lambda name: MEASURES[name](filled).cast("long")


def add_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every measure as a column; a null text counts as empty."""
    measured = measure_text(F.col(text))
    return docs.withColumns({name: measured(name) for name in MEASURES})


def order_rules(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Measure], Column]] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[str]:
    """Rule names, most rejections per second on a sample first.

    The sample has at most ``sample_rows`` documents and is read from as few
    files as give that many.  An empty table keeps the given order.
    """
    sample = docs.select(text).sample(0.2, seed=7).limit(sample_rows).persist()
    try:
        if sample.count() == 0:
            return list(rules)
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = F.avg(rule(measure_text(F.col(text))).cast("int"))
            share = sample.agg(rejected).first()[0]
            gain[name] = share / (time.perf_counter() - began)
        return sorted(rules, key=lambda name: -gain[name])
    finally:
        sample.unpersist()


def first_rejection(
    measured: Measure,
    order: Sequence[str],
    rules: Mapping[str, Callable[[Measure], Column]] = RULES,
) -> Column:
    """Name of the first rule in ``order`` that rejects the document, else
    null.  Rules after it are not evaluated."""
    return F.coalesce(*(F.when(rules[name](measured), F.lit(name)) for name in order))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, columns unchanged.  Null and empty
    texts have no words and are rejected; repeated rows are judged alike."""
    rejected = first_rejection(measure_text(F.col(text)), order_rules(docs, text=text))
    return docs.where(rejected.isNull())
