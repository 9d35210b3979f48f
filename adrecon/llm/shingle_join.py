"""Link documents whose sets of word shingles have a high Jaccard similarity.

Every link is found.  Two sets that are similar enough share one of their
first shingles in any fixed order, if enough first ones are taken.  Each such
shingle, with the band of the set's size, names a tile; only sets of one tile
are compared.  Shingles that many documents share come last in the order, so
common passages do not fill tiles.

Each set has a bitmap that holds, for each bit, whether an odd number of its
shingles hash there.  Every differing bit of two bitmaps is a shingle that only
one set has, which bounds the overlap from above; pairs that pass are decided
by intersecting the sorted sets.  Most pairs never become rows: the tile join
itself compares short bitmaps, and the places of the shared shingle, as before
the first one that two sets share neither has any of the other's.

Only connected groups are asked for, so a tile of many near copies is not
compared pair by pair: its sets are first compared with one of them, and
afterwards only sets that no chain of links connects yet.  That one is the most
typical set, whose first shingles are mostly common ones.  An edited copy adds
rare shingles, which come first, so the typical set is the text that the others
were copied from or close to it, and links with most sets that link at all.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.components import connected_components
from adrecon.llm.shipping import ship_package
from adrecon.llm.staging import staged
from adrecon.llm.words import chunks, mix, shingle_sets

COMMON_SHARE = 0.0005  # of all documents
SHORT_BITS = 512  # tells sets of up to about a thousand shingles apart


def _common_shingles(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Sorted hashes of shingles that many documents have.

    Each batch of documents reports what recurs in it, and the reports are
    added up, so rarer shingles may be missed; the order of shingles decides
    how fast links are found, not which.  The number of shingles returned is at
    most the mean size of a set divided by ``COMMON_SHARE``.
    """

    def recurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [hashes for texts in chunks(batch[text]) for hashes in shingle_sets(texts, width)]
            found, counts = np.unique(np.concatenate(sets or [np.empty(0, dtype=np.uint64)]), return_counts=True)
            often = counts >= max(3, COMMON_SHARE * len(batch))
            yield pd.DataFrame({"shingle": found[often].view(np.int64), "count": counts[often]})

    least = max(20, COMMON_SHARE * docs.count())
    counts = docs.select(text).mapInPandas(recurring, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    common = counts.where(F.col("count") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(common.to_numpy(dtype=np.int64).view(np.uint64))


def _bands(size: int, percent: int) -> range:
    """Size bands, each twice as wide as the one before, where a set of this
    size can meet a partner that is no larger."""
    smallest = -(-size * percent // 100)
    return range(smallest.bit_length(), size.bit_length() + 1)


def _long_bits(size: int) -> int:
    """Four to eight bits per shingle, in a power of two of 64-bit numbers."""
    return 64 << max(0, (size // 16).bit_length())


def _bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefix(size: int, percent: int) -> int:
    """How many first shingles of a set name tiles."""
    return size - (size * percent + 99) // 100 + 1


def _tiles(hashes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The tiles of the set's first shingles in order, band after band, its own
    band last; and how many of these shingles are rare."""
    size = len(hashes)
    is_common = np.zeros(size, dtype=bool)
    if len(common):
        is_common = common[np.searchsorted(common[:-1], hashes)] == hashes
    prefix = _prefix(size, percent)
    first = np.concatenate((hashes[~is_common], hashes[is_common]))[:prefix]
    tiles = np.concatenate([mix(first + np.uint64(band)) for band in _bands(size, percent)]).view(np.int64)
    return tiles, min(prefix, size - int(is_common.sum()))


def _differing_bits(left: Column, right: Column) -> Column:
    """Bits in which two bitmaps differ; the longer one, of at most twice the
    length, is folded in half first."""

    def xor(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    length = F.least(F.size(left), F.size(right))

    def folded(bitmap: Column) -> Column:
        halves = xor(F.slice(bitmap, F.lit(1), length), F.slice(bitmap, length + 1, length))
        return F.when(F.size(bitmap) > length, halves).otherwise(bitmap)

    return F.aggregate(xor(folded(left), folded(right)), F.lit(0), lambda total, bits: total + F.bit_count(bits))


def _summarise(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: key, n_shingles, set_id (alike for equal sets), long and
    short bitmap, tiles, how many shingles name tiles, and how many of those are
    rare."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, text, width))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begin = 0
            for texts in chunks(batch["text"]):
                sets = shingle_sets(texts, width)
                some = [hashes if len(hashes) else np.zeros(1, dtype=np.uint64) for hashes in sets]
                out = pd.DataFrame({"key": batch["key"].iloc[begin : begin + len(texts)].array})
                begin += len(texts)
                out["n_shingles"] = [len(hashes) for hashes in sets]
                out["set_id"] = [mix(hashes).sum(dtype=np.uint64).astype(np.int64) for hashes in some]
                out["bitmap"] = [_bitmap(hashes, _long_bits(len(hashes))) for hashes in sets]
                out["short"] = [_bitmap(hashes, SHORT_BITS) for hashes in sets]
                out["prefix"] = [_prefix(len(hashes), percent) for hashes in sets]
                tiled = [_tiles(hashes, common.value, percent) if len(hashes) else ([], 0) for hashes in sets]
                out["tiles"], out["rare"] = [tiles for tiles, _ in tiled], [rare for _, rare in tiled]
                yield out

    kind = docs.schema[key].dataType.simpleString()
    schema = "key {0}, n_shingles long, set_id long, bitmap array<long>, short array<long>, prefix int, tiles array<long>, rare int".format(kind)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(summarise, schema)


def _can_link(left: Column, right: Column, overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (left + right - overlap)


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(*[F.col(column).alias(name if column == "set_id" else name + "_" + column) for column in sets.columns])


def _postings() -> Column:
    """Each tile of a set with the place of its shingle, whether it is in the
    set's own band, and the tile of the shingle before."""

    def posting(tile: Column, at: Column) -> Column:
        place = at % F.col("prefix")
        own = at >= F.size("tiles") - F.col("prefix")
        before = F.when(place > 0, F.get("tiles", at - 1))
        return F.struct(tile.alias("tile"), place.alias("place"), own.alias("own"), before.alias("before"))

    return F.transform("tiles", posting)


def _typical_first() -> Column:
    """A number for each set that is lower the fewer rare shingles name its
    tiles; the lower bits tell sets apart."""
    return F.shiftleft(F.least("rare", F.lit(2047)).cast("long"), 52) + F.col("set_id").bitwiseAND((1 << 52) - 1)


def _can_link_in_tile(percent: int) -> Column:
    """Whether the sets of sides a and b may be similar, unless they have met
    in the tile before."""
    left, right = F.col("a_n_shingles"), F.col("b_n_shingles")
    after = F.least(left - F.col("a_place"), right - F.col("b_place"))
    apart = F.lit(0)
    for i in range(SHORT_BITS // 64):
        apart = apart + F.bit_count(F.col("a_short")[i].bitwiseXOR(F.col("b_short")[i]))
    # Sets that share several bands or neighbouring shingles meet once for all.
    new = (F.col("a_own") | F.col("b_own")) & F.coalesce(F.col("a_before") != F.col("b_before"), F.lit(True))
    by_bits = F.floor((left + right - apart) / 2)
    return new & _can_link(left, right, after, percent) & _can_link(left, right, by_bits, percent)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sizes and bitmaps allow to be similar."""
    known = sets.select("set_id", "n_shingles", "bitmap")
    both = pairs.join(_side(known, "a"), "a").join(_side(known, "b"), "b")
    apart = _differing_bits(F.col("a_bitmap"), F.col("b_bitmap"))
    left, right = F.col("a_n_shingles"), F.col("b_n_shingles")
    at_most = F.least(left, right, F.floor((left + right - apart) / 2))
    return staged(both.where(_can_link(left, right, at_most, percent)).select("a", "b"))


def _shingle_arrays(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The sorted shingles of every set in ``pairs``, from one of its texts."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in chunks(batch["text"]):
                found = shingle_sets(texts, width)
                ids = [mix(hashes).sum(dtype=np.uint64).astype(np.int64) for hashes in found]
                yield pd.DataFrame({"set_id": ids, "shingles": [hashes.view(np.int64) for hashes in found]})

    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = wanted.join(sets, "set_id").select(F.col("key").alias("wanted"))
    texts = docs.join(wanted, F.col("key").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    return staged(texts.mapInPandas(shingles, "set_id long, shingles array<long>"))


def _similar(pairs: DataFrame, arrays: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    both = pairs.join(_side(arrays, "a"), "a").join(_side(arrays, "b"), "b")
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
    linked = _can_link(F.size("a_shingles"), F.size("b_shingles"), overlap, percent)
    return staged(both.where(linked).select("a", "b").distinct())


def _still_apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that ``links`` do not connect."""
    groups = connected_components(links)
    left = groups.select(F.col("node").alias("a"), F.col("component").alias("a_group"))
    right = groups.select(F.col("node").alias("b"), F.col("component").alias("b_group"))
    both = pairs.join(left, "a", "left").join(right, "b", "left")
    return both.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")


def _connect(links: DataFrame, pairs: DataFrame, arrays: DataFrame, percent: int) -> DataFrame:
    """``links`` with enough of the similar ``pairs`` to connect whatever all
    of them would connect.

    One pair of every set is decided first; pairs that are connected by then
    need no decision.
    """
    chosen = staged(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    links = staged(links.union(_similar(chosen, arrays, percent)))
    rest = staged(_still_apart(pairs.join(chosen, ["a", "b"], "left_anti"), links))
    return staged(links.union(_similar(rest, arrays, percent)))


def link_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """One row per document: key, n_shingles and component_id.

    Documents link when ``100 * shared >= percent * united`` shingles of
    ``width`` words.  ``component_id`` is the smallest key that links lead to,
    a document's own included.  Null, empty and blank texts have no shingles
    and link with nothing.  Repeated rows are kept; a null key is passed over
    where another key can name the component.
    """
    ship_package(docs.sparkSession)
    summary = staged(_summarise(docs, key, text, width, percent))
    filled = summary.where("n_shingles > 0")
    alike = [F.min(column).alias(column) for column in ["key", "n_shingles", "bitmap", "short", "rare"]]
    sets = staged(filled.groupBy("set_id").agg(*alike))

    posted = filled.select("set_id", "n_shingles", "rare", F.inline(_postings()))
    first = posted.groupBy("tile").agg(F.min(_typical_first()).alias("first"), F.max(_typical_first()).alias("last"))
    shared = staged(first.where("first != last").select("tile", "first"))
    members = staged(posted.join(shared, "tile").distinct())

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Each set first meets the typical one it shares most tiles with.
    met = members.where(_typical_first() != F.col("first")).groupBy("set_id", "first").count().groupBy("set_id")
    met = met.agg(F.max(F.struct("count", "first")).alias("most"))
    met = met.select("most.first", F.col("set_id").alias("b"))
    typical = sets.select(_typical_first().alias("first"), F.col("set_id").alias("a"))
    pairs = met.join(typical, "first").select("a", "b")
    pairs = _likely(pairs, sets, percent)
    links = _similar(pairs, _shingle_arrays(pairs, sets, texts, width), percent)
    groups = connected_components(links)

    # Tiles where sets are not all connected yet: compare across groups.
    grouped = members.join(groups, members["set_id"] == groups["node"], "left")
    grouped = staged(grouped.select(*members.columns, F.coalesce("component", "set_id").alias("group")))
    mixed = grouped.groupBy("tile").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    rest = staged(grouped.join(mixed, "tile", "left_semi").join(sets.select("set_id", "short"), "set_id"))
    left, right = _side(rest, "a"), _side(rest, "b")
    in_tile = (F.col("a_tile") == F.col("b_tile")) & (F.col("a_group") < F.col("b_group"))
    across = left.join(right, in_tile & _can_link_in_tile(percent))
    pairs = _likely(across.select("a", "b").distinct(), sets, percent)
    links = _connect(links, pairs, _shingle_arrays(pairs, sets, texts, width), percent)
    groups = connected_components(links)

    named = sets.select("set_id", "key").join(groups, sets["set_id"] == groups["node"], "left")
    named = staged(named.select("set_id", "key", F.coalesce("component", "set_id").alias("group")))
    lowest = named.groupBy("group").agg(F.min("key").alias("component_id"))
    named = staged(named.join(lowest, "group").select("set_id", "component_id"))
    linked = summary.select("key", "n_shingles", "set_id").join(named, "set_id", "left")
    smallest = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return linked.select(F.col("key").alias(key), "n_shingles", smallest.alias("component_id"))
