"""Find collocations: phrases whose words meet more often than their parts do.

Every word starts a suffix of its piece of text.  Suffixes are cut to the longest
phrase asked for, sent to tasks by ranges of their leading words, and sorted there
by multikey quicksort: a three-way partition by the first word, then the next.
The part equal to the pivot holds all suffixes that start with one phrase, so its
size is the phrase's count, and parts too small for the least count are abandoned
unsorted.

Most suffixes never leave their task.  Words and then pairs of words are counted
first, and two bitmaps of fixed size tell which suffixes can still start a
frequent phrase.  A bitmap may let rare ones pass, which costs time but changes no
count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecon.llm.shipping import ship_package
from adrecon.llm.staging import staged
from adrecon.llm.words import byte_table, chunks, mix, word_spans

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
BITMAP_BITS = 1 << 27  # 16 MB, whatever the number of texts
SUFFIXES_PER_TASK = 2_000_000
_ENDS_PIECE = b".,;:!?\n\x0b\x0c\r"
_IN_WORD = byte_table(b" \t" + _ENDS_PIECE)
_IN_PIECE = byte_table(_ENDS_PIECE)
_PAIR_FACTOR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class _Words:
    """The words of about a megabyte of texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray  # row of each word's text
    codes: np.ndarray  # hash of word and language
    follows: np.ndarray  # whether the next word stands in the same piece


def _read_words(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, _Words]]:
    for batch in batches:
        begin = 0
        for texts in chunks(batch["text"]):
            rows = batch.iloc[begin : begin + len(texts)]
            begin += len(texts)
            data = b"\n".join(texts)
            starts, ends, hashes = word_spans(data, _IN_WORD)
            owners = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right")
            languages = rows["language_code"].to_numpy(dtype=np.int64).view(np.uint64)
            borders = np.flatnonzero(~_IN_PIECE[np.frombuffer(data, dtype=np.uint8)])
            follows = np.zeros(len(starts), dtype=bool)
            follows[:-1] = np.searchsorted(borders, ends[:-1]) == np.searchsorted(borders, starts[1:])
            yield rows, _Words(data, starts, ends, owners, mix(hashes + languages[owners]), follows)


def _count_words(texts: DataFrame) -> DataFrame:
    """Every word: its code, language, word and count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words in _read_words(batches):
            codes, first, counts = np.unique(words.codes, return_index=True, return_counts=True)
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            yield pd.DataFrame(
                {
                    "code": codes.view(np.int64),
                    "language": rows["language"].array[words.texts[first]],
                    "word": [words.data[start:end] for start, end in spans],
                    "count": counts,
                }
            )

    counted = texts.mapInPandas(count, "code long, language string, word binary, count long")
    named = F.struct("language", "word")
    words = counted.groupBy("code").agg(F.min(named).alias("named"), F.max(named).alias("other"), F.sum("count").alias("count"))
    clash = F.raise_error(F.lit("two words have one code; pass another seed"))
    # Two words of one code would be counted as one, so the job fails instead.
    checked = words.where(F.when(F.col("named") != F.col("other"), clash).otherwise(F.lit(True)))
    return checked.select("code", "named.language", F.col("named.word").cast("string").alias("word"), "count")


def _bitmap(codes: DataFrame) -> np.ndarray:
    """A bit for each value that the ``code`` column holds."""
    place = F.pmod("code", F.lit(BITMAP_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    parts = codes.select(place.alias("place")).groupBy(F.expr("place div 64").alias("part")).agg(F.bit_or(bit).alias("bits"))
    found = parts.toPandas()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    bitmap[found["part"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint64)


def _marked(codes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _pair_codes(codes: np.ndarray) -> np.ndarray:
    """A code for each word with the next one."""
    return mix(codes[:-1] * _PAIR_FACTOR + codes[1:])


def _count_pairs(texts: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """Pairs of neighbouring frequent words: code, count.  Pairs may share a
    code, so counts are upper bounds."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words in _read_words(batches):
            known = _marked(words.codes, shared.value)
            pairs = _pair_codes(words.codes)[words.follows[:-1] & known[:-1] & known[1:]]
            codes, counts = np.unique(pairs, return_counts=True)
            yield pd.DataFrame({"code": codes.view(np.int64), "count": counts})

    return texts.mapInPandas(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def _distinct_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of word codes, and how often each occurs."""
    alike = np.zeros(len(suffixes), dtype=np.int64)
    for column in suffixes.T:
        # Both numbers are below 2**31, so together they stay exact.
        alike = np.unique(alike << 32 | np.unique(column, return_inverse=True)[1], return_inverse=True)[1]
    _, first, counts = np.unique(alike, return_index=True, return_counts=True)
    return suffixes[first], counts


def _find_suffixes(texts: DataFrame, frequent_pairs: np.ndarray) -> DataFrame:
    """Suffixes of at most ``LONGEST`` words, as long as all their pairs can be
    frequent: a code per word, 0 after the last one, and a count."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_pairs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words in _read_words(batches):
            goes_on = np.zeros(len(words.codes) + LONGEST, dtype=bool)
            goes_on[: len(words.codes)] = words.follows
            goes_on[: max(0, len(words.codes) - 1)] &= _marked(_pair_codes(words.codes), shared.value)
            padded = np.concatenate((words.codes, np.zeros(LONGEST, dtype=np.uint64)))
            starts = np.flatnonzero(goes_on)
            suffixes = np.zeros((len(starts), LONGEST), dtype=np.uint64)
            suffixes[:, 0] = padded[starts]
            inside = np.ones(len(starts), dtype=bool)
            for i in range(1, LONGEST):
                inside &= goes_on[starts + i - 1]
                suffixes[inside, i] = padded[starts[inside] + i]
            suffixes, counts = _distinct_suffixes(suffixes)
            columns = {"w%d" % i: suffixes[:, i].view(np.int64) for i in range(LONGEST)}
            yield pd.DataFrame(columns | {"count": counts})

    schema = "".join("w%d long, " % i for i in range(LONGEST)) + "count long"
    return texts.mapInPandas(find, schema)


def sort_suffixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """The phrases of two words and more that ``least`` suffixes or more start
    with, each with its count, by multikey quicksort.

    ``suffixes`` has a row of word codes for each suffix, 0 after its last word,
    and ``counts`` how many suffixes each row stands for.
    """
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        pointers, depth = parts.pop()
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        for part in (pointers[words < pivot], pointers[words > pivot]):
            if counts[part].sum() >= least:
                parts.append((part, depth))
        equal = pointers[words == pivot]
        size = int(counts[equal].sum())
        if pivot != 0 and size >= least:
            if depth > 0:
                yield suffixes[equal[0], : depth + 1], size
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))


def _outermost(suffixes: np.ndarray, lowest: bool) -> np.ndarray:
    """The first or last suffix in sorted order."""
    rows = suffixes
    for column in range(suffixes.shape[1]):
        values = rows[:, column]
        rows = rows[values == (values.min() if lowest else values.max())]
    return rows[0]


def _count_range(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple, int]]:
    """Phrase counts in one range of suffixes.

    Phrases that its first or last suffix starts with may go on in the ranges
    beside it, so they are reported however rare they are here.
    """
    at_edge = set()
    for suffix in (_outermost(suffixes, True), _outermost(suffixes, False)):
        alike = np.ones(len(suffixes), dtype=bool)
        for length, word in enumerate(suffix.tolist(), 1):
            alike &= suffixes[:, length - 1] == word
            phrase = tuple(suffix[:length].tolist())
            if word != 0 and length > 1 and phrase not in at_edge:
                at_edge.add(phrase)
                yield phrase, int(counts[alike].sum())
    for words, size in sort_suffixes(suffixes, counts, least):
        phrase = tuple(words.tolist())
        if phrase not in at_edge:
            yield phrase, size


def _count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """Phrases of two words and more with ``least`` occurrences: codes, count."""
    words = ["w%d" % i for i in range(LONGEST)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch.to_numpy(dtype=np.int64) for batch in batches if len(batch)]
        if found:
            rows = np.concatenate(found)
            phrases = list(_count_range(rows[:, :-1], rows[:, -1], least))
            yield pd.DataFrame(phrases, columns=["codes", "count"])

    tasks = 1 + suffixes.count() // SUFFIXES_PER_TASK
    routed = suffixes.repartitionByRange(tasks, *words).mapInPandas(count, "codes array<long>, count long")
    return routed.groupBy("codes").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def count_phrases(
    docs: DataFrame, least: int, text: str = "text", language: str = "lang", seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Phrases with ``least`` occurrences or more, and the languages' sizes.

    The first table has language, words (an array of one to ``LONGEST``) and
    count; the second has language and n, the number of all its words.
    """
    ship_package(docs.sparkSession)
    named = F.coalesce(F.col(language), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        F.col(text).alias("text"), named.alias("language"), F.xxhash64(named, F.lit(seed)).alias("language_code")
    )
    all_words = staged(_count_words(texts))
    words = all_words.where(F.col("count") >= least)
    pairs = _count_pairs(texts, _bitmap(words)).where(F.col("count") >= least)
    phrases = staged(_count_phrases(staged(_find_suffixes(texts, _bitmap(pairs))), least))

    spelled = phrases.select("codes", "count", F.posexplode("codes").alias("place", "code"))
    spelled = spelled.join(words.select("code", "language", "word"), "code").groupBy("codes", "count", "language")
    in_order = F.sort_array(F.collect_list(F.struct("place", "word")))
    spelled = spelled.agg(F.transform(in_order, lambda part: part["word"]).alias("words"))
    single = words.select("language", F.array("word").alias("words"), "count")
    return staged(single.union(spelled.select("language", "words", "count"))), all_words.groupBy("language").agg(F.sum("count").alias("n"))


def _parts(words: str, shortest: int) -> str:
    """SQL for the runs of ``shortest`` words and more that are shorter than the
    whole phrase."""
    runs = "transform(sequence(1, size({0}) - length + 1), start -> slice({0}, start, length))".format(words)
    return "flatten(transform(sequence({1}, size({0}) - 1), length -> {2}))".format(words, shortest, runs)


def find_collocations(
    docs: DataFrame,
    least: int = 30,
    covered_percent: int = 80,
    most: int = 2000,
    text: str = "text",
    language: str = "lang",
    seed: int = 0,
) -> DataFrame:
    """The ``most`` best phrases of two to ``LONGEST`` words of each language.

    Texts are split into pieces at punctuation and line ends, and pieces into
    words at blanks, with A-Z in lower case.  A phrase with a occurrences, cut into
    parts with l and r, scores ``2000000 * a / (l + r)``, rounded down; its lowest
    cut counts, and of equal ones the one after fewest words.  Phrases with fewer
    than ``least`` occurrences are left out, and so are those of which
    ``covered_percent`` or more lie inside one longer phrase.

    Returns language, rank, phrase, a, l, r, n (the language's words) and score.
    Null languages count as one, null texts as empty; repeated rows count again.
    """
    phrases, sizes = count_phrases(docs, least, text, language, seed)
    longer = phrases.where(F.size("words") > 1)
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "language",
        "words",
        F.col("count").alias("a"),
        "cut",
        F.slice("words", F.lit(1), F.col("cut")).alias("left_words"),
        F.slice("words", F.col("cut") + 1, F.size("words")).alias("right_words"),
    )
    left = phrases.select("language", F.col("words").alias("left_words"), F.col("count").alias("l"))
    right = phrases.select("language", F.col("words").alias("right_words"), F.col("count").alias("r"))
    scored = cuts.join(left, ["language", "left_words"]).join(right, ["language", "right_words"])
    scored = scored.withColumn("score", F.expr("cast(cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0)) div (l + r) as long)"))
    lowest = scored.groupBy("language", "words").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("lowest"))

    inside = phrases.where(F.size("words") > 2).select("language", "count", F.explode(F.expr(_parts("words", 2))).alias("words"))
    covering = inside.groupBy("language", "words").agg(F.max("count").alias("covering"))
    kept = lowest.join(covering, ["language", "words"], "left").where(
        F.col("covering").isNull() | (100 * F.col("covering") < covered_percent * F.col("lowest.a"))
    )
    phrase = F.array_join("words", " ").alias("phrase")
    best_first = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("language", phrase, "lowest.a", "lowest.l", "lowest.r", "lowest.score")
    ranked = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.join(sizes, "language").select("language", "rank", "phrase", "a", "l", "r", "n", "score")
