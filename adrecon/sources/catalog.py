"""Saved pages of the report catalog: profiles, reports and report files.

Each listing is a chain of pages.  Page 0 is the page requested without a
token (NULL ``request_token``); page k+1 is the page whose ``request_token``
is page k's ``next_page_token``.  Pages stored out of order are put back in
order by following all chains at once in jumps of 1, 2, 4, ... pages, until a
jump reaches no new page; a cycle of tokens ends there too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon import schemas
from adrecon.functions import parse_date
from adrecon.storage import materialize

PROFILES = "profiles"
REPORTS = "reports"
FILES = "files"

# The column naming each listing in its page table.
LISTING_COLUMN = {PROFILES: None, REPORTS: "profile_id", FILES: "report_id"}

# Stands for the missing token of a listing's first page; tokens are prefixed
# with "t", so none equals it.
_FIRST = "first"


def _tagged(pages: DataFrame, kind: str) -> DataFrame:
    column = LISTING_COLUMN[kind]
    listing = F.lit("") if column is None else F.col(column)
    return pages.select(
        F.lit(kind).alias("kind"),
        listing.alias("listing_id"),
        "request_token",
        "next_page_token",
        "items",
    )


def _reached(links: DataFrame) -> DataFrame:
    """The page number of every token that some chain leads to, as
    (listing_id, at, page_no); the smallest where several lead there."""
    first = links.where(F.col("at") == _FIRST).select("listing_id", "at", F.lit(0).alias("page_no"))
    reached = materialize(first.distinct())
    jumps = materialize(links.where("`to` IS NOT NULL").select("listing_id", "at", "to").distinct())
    found, distance = reached.count(), 1
    while True:
        ahead = reached.join(jumps, ["listing_id", "at"])
        ahead = ahead.select("listing_id", F.col("to").alias("at"), F.col("page_no") + distance)
        reached = materialize(reached.union(ahead).groupBy("listing_id", "at").agg(F.min("page_no").alias("page_no")))
        before, found = found, reached.count()
        if found == before:
            return reached
        onward = jumps.select("listing_id", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(onward, ["listing_id", "to"]).select("listing_id", "at", F.col("further").alias("to"))
        jumps = materialize(jumps.distinct())
        distance *= 2


def page_numbers(spark: SparkSession, **pages_by_kind: DataFrame) -> DataFrame:
    """Chain position of every distinct (kind, listing_id, request_token,
    next_page_token) link of the given page tables (keywords ``profiles``,
    ``reports``, ``files``); ``page_no`` is NULL for pages never reached.

    All listings of all kinds are numbered together.
    """
    links = None
    for kind, pages in pages_by_kind.items():
        part = _tagged(pages, kind).select(
            F.concat_ws("/", "kind", "listing_id").alias("listing_id"),
            "request_token",
            "next_page_token",
        )
        links = part if links is None else links.unionByName(part)
    token = F.concat(F.lit("t"), F.col("next_page_token"))
    links = materialize(
        links.distinct().select(
            "*",
            F.coalesce(F.concat(F.lit("t"), F.col("request_token")), F.lit(_FIRST)).alias("at"),
            F.when(F.col("next_page_token") != "", token).alias("to"),
        )
    )
    numbered = links.join(_reached(links), ["listing_id", "at"], "left")
    kind_and_listing = F.split(F.col("listing_id"), "/", 2)
    return numbered.select(
        kind_and_listing[0].alias("kind"),
        kind_and_listing[1].alias("listing_id"),
        "request_token",
        "next_page_token",
        "page_no",
    )


def number_pages(pages: DataFrame, kind: str, numbers: DataFrame) -> DataFrame:
    """Stored pages of one kind, tagged with ``listing_id``, ``page_no`` and
    ``last`` (a reached page with no next token)."""
    tagged = _tagged(pages, kind)
    mine = numbers.filter(F.col("kind") == kind).select(
        F.col("listing_id").alias("_n_listing"),
        F.col("request_token").alias("_n_request"),
        F.col("next_page_token").alias("_n_next"),
        "page_no",
    )
    joined = tagged.join(
        mine,
        (tagged["listing_id"] == mine["_n_listing"])
        & tagged["request_token"].eqNullSafe(mine["_n_request"])
        & tagged["next_page_token"].eqNullSafe(mine["_n_next"]),
        "left",
    ).drop("_n_listing", "_n_request", "_n_next")
    no_next = F.col("next_page_token").isNull() | (F.col("next_page_token") == "")
    return joined.withColumn("last", F.col("page_no").isNotNull() & no_next)


def page_order(spark: SparkSession, profiles: DataFrame, reports: DataFrame, files: DataFrame) -> DataFrame:
    """Position of every stored page of the three listings:
    kind, listing_id ('' for profiles), request_token, page_no, last."""
    numbers = page_numbers(spark, profiles=profiles, reports=reports, files=files)
    parts = [
        number_pages(pages, kind, numbers).select(
            "kind", "listing_id", "request_token", "page_no", "last"
        )
        for kind, pages in ((PROFILES, profiles), (REPORTS, reports), (FILES, files))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _items(spark: SparkSession, pages: DataFrame, kind: str, numbers: DataFrame | None) -> DataFrame:
    if numbers is None:
        numbers = page_numbers(spark, **{kind: pages})
    numbered = number_pages(pages, kind, numbers).filter(F.col("page_no").isNotNull())
    return numbered.select(
        F.col("listing_id").alias("_listing_id"),
        "page_no",
        F.posexplode("items").alias("pos", "_item"),
    ).withColumn("pos", F.col("pos").cast("int"))


def flatten_profiles(
    spark: SparkSession, profile_pages: DataFrame, numbers: DataFrame | None = None
) -> DataFrame:
    """One row per profile in listing order; ``numbers`` from
    ``page_numbers`` saves a recursive pass when several listings are read."""
    items = _items(spark, profile_pages, PROFILES, numbers)
    return items.select(
        "page_no",
        "pos",
        F.col("_item.profileId").alias("profile_id"),
        F.col("_item.userName").alias("user_name"),
        F.col("_item.accountId").alias("account_id"),
    )


def flatten_reports(
    spark: SparkSession, report_pages: DataFrame, numbers: DataFrame | None = None
) -> DataFrame:
    """One row per report of each profile's listing, in listing order."""
    items = _items(spark, report_pages, REPORTS, numbers)
    return items.select(
        F.col("_listing_id").alias("profile_id"),
        "page_no",
        "pos",
        F.col("_item.id").alias("report_id"),
        F.col("_item.name").alias("name"),
        F.col("_item.type").alias("type"),
    )


def flatten_files(
    spark: SparkSession, file_pages: DataFrame, numbers: DataFrame | None = None
) -> DataFrame:
    """One row per report file of each report's listing, newest first."""
    items = _items(spark, file_pages, FILES, numbers)

    def as_date(c):
        return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_date(c))

    return items.select(
        F.col("_listing_id").alias("report_id"),
        "page_no",
        "pos",
        F.col("_item.id").alias("file_id"),
        F.col("_item.fileName").alias("file_name"),
        F.col("_item.status").alias("status"),
        F.col("_item.format").alias("format"),
        as_date(F.col("_item.dateRange.startDate")).alias("start_date"),
        as_date(F.col("_item.dateRange.endDate")).alias("end_date"),
        F.col("_item.dateRange.endDate").alias("_end_text"),
    )


def read_catalog(spark: SparkSession, path: str, kind: str, fmt: str = "json") -> DataFrame:
    """Flattened listing of saved catalog pages under ``path``: ``kind`` is
    'profiles', 'reports' or 'files'; pages are JSON lines (one page per
    line, with the page fields of the page tables) or Parquet."""
    schema = {
        PROFILES: schemas.PROFILE_PAGES,
        REPORTS: schemas.REPORT_PAGES,
        FILES: schemas.FILE_PAGES,
    }[kind]
    reader = spark.read.schema(schema)
    pages = reader.json(path) if fmt == "json" else reader.parquet(path)
    if kind == PROFILES:
        return flatten_profiles(spark, pages)
    if kind == REPORTS:
        return flatten_reports(spark, pages)
    return flatten_files(spark, pages).drop("_end_text")
