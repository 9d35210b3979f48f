"""Declared schemas of the tables the library reads and writes.

Nothing is inferred: raw files are bound to these schemas by position, and
stored tables are checked against them.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
SUMMED_MONEY = DecimalType(28, 4)
COST = DecimalType(28, 6)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLACEMENTS = _struct(
    ("client_name", StringType()),
    ("media_name", StringType()),
    ("plan_month", DateType()),
    ("publisher", StringType()),
    ("product", StringType()),
    ("campaign", StringType()),
    ("placement", StringType()),
    ("placement_number", StringType()),
    ("cost_method", StringType()),
    ("package_type", StringType()),
    ("package_id", LongType()),
    ("adserver_placement_id", LongType()),
    ("placement_key", LongType()),
    ("planned_cost", MONEY),
    ("planned_impressions", LongType()),
    ("placement_rate", MONEY),
)

# The flattened plan, in the column order of a plan export file.
PLAN = _struct(
    ("snapshot_date", DateType()),
    ("month", StringType()),
    ("publisher", StringType()),
    ("product", StringType()),
    ("campaign", StringType()),
    ("placement", StringType()),
    ("placement_number", StringType()),
    ("cost_method", StringType()),
    ("package_type", StringType()),
    ("package_id", LongType()),
    ("adserver_placement_id", LongType()),
    ("planned_cost", MONEY),
    ("planned_impressions", LongType()),
    ("placement_rate", MONEY),
)

DELIVERY = _struct(
    ("date", DateType()),
    ("campaign_id", LongType()),
    ("campaign", StringType()),
    ("placement_id", LongType()),
    ("placement", StringType()),
    ("site", StringType()),
    ("placement_cost_structure", StringType()),
    ("placement_rate", MONEY),
    ("impressions", LongType()),
    ("viewable_impressions", LongType()),
    ("clicks", LongType()),
    ("video_plays", LongType()),
    ("video_completions", LongType()),
    ("media_cost", MONEY),
    ("source_file", StringType()),
    ("loaded_at", TimestampType()),
)

# Columns of a raw delivery report, by position.
REPORT_FIELDS = [
    ("date", DateType()),
    ("campaign_id", LongType()),
    ("campaign", StringType()),
    ("placement_id", LongType()),
    ("placement", StringType()),
    ("placement_cost_structure", StringType()),
    ("placement_rate", MONEY),
    ("impressions", LongType()),
    ("viewable_impressions", LongType()),
    ("clicks", LongType()),
    ("video_plays", LongType()),
    ("video_completions", LongType()),
    ("media_cost", MONEY),
]

REPORT_ROWS = _struct(("file_id", LongType()), *REPORT_FIELDS)

PLAN_FILE_ROWS = _struct(("file_id", LongType()), *[(f.name, f.dataType) for f in PLAN.fields])

LANDED_FILES = _struct(
    ("file_id", LongType()),
    ("path", StringType()),
    ("kind", StringType()),
    ("landed_at", TimestampType()),
    ("content", StringType()),
)

DAILY_DELIVERY = _struct(
    ("date", DateType()),
    ("month", StringType()),
    ("campaign_id", LongType()),
    ("campaign", StringType()),
    ("placement_id", LongType()),
    ("placement", StringType()),
    ("placement_cost_structure", StringType()),
    ("placement_rate", MONEY),
    ("impressions", LongType()),
    ("viewable_impressions", LongType()),
    ("clicks", LongType()),
    ("video_plays", LongType()),
    ("video_completions", LongType()),
    ("media_cost", SUMMED_MONEY),
)

ENRICHED_PLAN = _struct(
    *[(f.name, f.dataType) for f in PLAN.fields if f.name != "snapshot_date"],
    ("child_num", LongType()),
)

COST_MATCH = _struct(
    *[("del_" + f.name, f.dataType) for f in DAILY_DELIVERY.fields],
    *[
        ("plan_" + f.name, f.dataType)
        for f in ENRICHED_PLAN.fields
        if f.name != "child_num"
    ],
    ("child_num", LongType()),
    ("delivered_cost", COST),
)

PROFILE_ITEM = _struct(
    ("profileId", StringType()),
    ("userName", StringType()),
    ("accountId", StringType()),
    ("kind", StringType()),
)
REPORT_ITEM = _struct(("id", StringType()), ("name", StringType()), ("type", StringType()))
FILE_ITEM = _struct(
    ("id", StringType()),
    ("fileName", StringType()),
    ("status", StringType()),
    ("format", StringType()),
    ("dateRange", _struct(("startDate", StringType()), ("endDate", StringType()))),
)


def _pages(parent, item):
    fields = [(parent, StringType())] if parent else []
    fields += [
        ("request_token", StringType()),
        ("next_page_token", StringType()),
        ("fetched_at", TimestampType()),
        ("items", ArrayType(item)),
    ]
    return _struct(*fields)


PROFILE_PAGES = _pages(None, PROFILE_ITEM)
REPORT_PAGES = _pages("profile_id", REPORT_ITEM)
FILE_PAGES = _pages("report_id", FILE_ITEM)

REPORT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("account_id", StringType()),
    ("report_name", StringType()),
    ("end_date", DateType()),
    ("requested_at", TimestampType()),
)

REPORT_VERDICTS = _struct(
    ("file_id", LongType()),
    ("lines", IntegerType()),
    ("data_rows", IntegerType()),
    ("header_ok", BooleanType()),
    ("total_ok", BooleanType()),
    ("totals_match", BooleanType()),
)
