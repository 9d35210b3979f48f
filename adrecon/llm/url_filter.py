"""Judge urls by a list of blocked and allowed sites of any length.

A rule is a host and a path, like ``example.com/en/``.  It fits the host, its
subdomains, and paths that start with the rule's path.  The listed entries go
into a blocked Bloom filter: a table of 64-bit words, where each entry sets a
few bits of a single word.  A url's possible entries are looked up there
first; only possible hits take part in the exact join with the list, which
removes the filter's false positives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.staging import staged

BITS_PER_ENTRY = 16
MAX_FILTER_WORDS = 1 << 20  # 8 MB; a longer list has more false positives, which the join removes
NOT_LISTED = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment,
    with A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _filter_bits(entry: Column) -> Column:
    """Four of the 64 bits of a filter word, chosen by the entry."""
    chosen = F.xxhash64(entry, F.lit("bits"))
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(chosen, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(4)
    ]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _filter_word(entry: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(words))


def build_filter(rules: DataFrame, entries: int) -> tuple[DataFrame, int]:
    """The filter as a table (word, bits) and its number of words."""
    words = min(MAX_FILTER_WORDS, max(1, math.ceil(entries * BITS_PER_ENTRY / 64)))
    entry = F.concat("rule_host", "rule_path")
    table = rules.groupBy(_filter_word(entry, words).alias("word")).agg(F.bit_or(_filter_bits(entry)).alias("bits"))
    return table, words


def _possible_entries(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (host suffix, path prefix) of a site that the list could hold:
    only numbers of host labels and path lengths that occur in it are tried."""
    labels, lengths = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))),
        F.collect_set(F.length("rule_path")),
    ).first()

    def up_to(numbers: list[int], most: Column) -> Column:
        return F.filter(F.array(*map(F.lit, sorted(numbers))), lambda n: n <= most)

    suffixes = up_to(labels, F.size(F.split("host", r"\.")))
    prefixes = up_to(lengths, F.length("path"))
    return (
        sites.select("host", "path", F.explode(suffixes).alias("n"))
        .select("host", "path", F.expr("substring_index(host, '.', -n)").alias("rule_host"))
        .select("host", "path", "rule_host", F.explode(prefixes).alias("n"))
        .select("host", "path", "rule_host", F.expr("substring(path, 1, n)").alias("rule_path"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    ``rules`` has the columns rule_host, rule_path and verdict and no
    repeated entries.  The longest entry that fits a url decides; where none
    fits, ``rule`` is null and the verdict is ``allow``.  Null urls and urls
    without ``://`` have an empty host and path and fit no rule.  Columns of
    ``pages`` named like the added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    entries = rules.count()
    if entries == 0:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(NOT_LISTED)})
    table, words = build_filter(rules, entries)
    tried = _possible_entries(pages.select("host", "path").distinct(), rules)
    entry = F.concat("rule_host", "rule_path")
    bits = _filter_bits(entry)
    # At most MAX_FILTER_WORDS rows, so every executor can hold the filter.
    possible = tried.withColumn("word", _filter_word(entry, words)).join(F.broadcast(table), "word")
    possible = possible.where(F.col("bits").bitwiseAND(bits) == bits).drop("word", "bits")
    hits = possible.join(rules, ["rule_host", "rule_path"]).withColumn("rule", entry)
    longest = F.max(F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")).alias("best")
    # Stored first, so that the join below can split a host that fills many rows.
    judged = staged(hits.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict"))
    kept = [name for name in pages.columns if name not in added]
    return pages.select(*kept, "host", "path").join(judged, ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(NOT_LISTED)).alias("verdict")
    )
