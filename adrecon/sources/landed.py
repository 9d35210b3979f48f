"""Landed raw files: delivery reports and plan exports.

A landed file is a row ``(file_id, content)``: ``content`` is the whole file
text.  Such rows come from the ``landed_files`` table, or from a folder of raw
files via ``read_raw_files`` (one row per file, its path as id).

Lines split at LF with a CR before it dropped; a final line break starts no
line.  Every kept line is one CSV record (comma separator, double-quote
quoting, doubled quotes inside quotes) and binds to its columns by position.
Splitting is a generator per file; the lines are then spread over all tasks
before they are parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from adrecon.functions import parse_date, parse_long, parse_money, utc_date
from adrecon.schemas import PLAN, REPORT_FIELDS

DELIVERY_REPORT = "delivery_report"
PLAN_EXPORT = "plan_export"
# Partition column of the tables that hold what landed files contain.
LANDING_DAY = "landed_on"

# A raw delivery report: free-form head lines, the column header on the last
# of them, data rows, then one total line.
REPORT_HEAD_LINES = 12
REPORT_TAIL_LINES = 1

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw files under ``path`` as ``(file_id, path, content)`` rows, the
    file's path standing in for its id; every file is read whole."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
    )


def file_lines(content: Column) -> Column:
    """The lines of a file's text as an array."""
    trimmed = F.regexp_replace(content, "\r?\n\\z", "")
    lines = F.split(trimmed, "\r?\n")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(lines)


def _csv_schema(n: int) -> str:
    return ", ".join("c{0} STRING".format(i) for i in range(n))


def csv_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields of a CSV line as a struct ``c0 .. c{n-1}``."""
    return F.from_csv(line, _csv_schema(n), _CSV_OPTIONS)


def _typed(field: Column, dtype) -> Column:
    if isinstance(dtype, DateType):
        return parse_date(field)
    if isinstance(dtype, LongType):
        return parse_long(field)
    if isinstance(dtype, DecimalType):
        return parse_money(field)
    if isinstance(dtype, StringType):
        return F.nullif(field, F.lit(""))
    raise TypeError(dtype)


def _bind(record: str, fields) -> list[Column]:
    return [
        _typed(F.col("{0}.c{1}".format(record, i)), dtype).alias(name)
        for i, (name, dtype) in enumerate(fields)
    ]


def _exploded_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A row per line of ``file_lines``, with its place and the file's line count.

    Texts are split at LF, once; the CR before it is dropped line by line, which
    is several times cheaper than looking for both in a whole large file.
    """
    pieces = files.select("file_id", *keep, F.split("content", "\n").alias("_pieces"))
    last = F.element_at("_pieces", -1)
    counted = pieces.select(
        "file_id",
        *keep,
        F.size("_pieces").alias("_size"),
        # What follows the final line break is no line.
        (F.size("_pieces") - F.when(last == "", 1).otherwise(0)).alias("_n"),
        "_pieces",
    )
    # The outer form, as the plain one first splits every text to look for empty arrays.
    lines = counted.select("file_id", *keep, "_size", "_n", F.posexplode_outer("_pieces").alias("_pos", "_piece"))
    ended_by_crlf = (F.col("_pos") < F.col("_size") - 1) & F.endswith("_piece", F.lit("\r"))
    line = F.when(ended_by_crlf, F.substring("_piece", 1, F.length("_piece") - 1)).otherwise(F.col("_piece"))
    return lines.filter(F.col("_pos") < F.col("_n")).select("file_id", *keep, "_n", "_pos", line.alias("_line"))


def parse_delivery_reports(
    files: DataFrame,
    head_lines: int = REPORT_HEAD_LINES,
    tail_lines: int = REPORT_TAIL_LINES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed delivery rows of raw reports: each file's head and tail lines are
    dropped, and every line between gives one row bound by position.

    Empty fields are NULL, integers written '123.0' read as integers, text
    keeps case and blanks, and a field that does not parse is NULL.

    A file's text is one cell, so one task splits it into lines.  The lines
    are then spread over all tasks for CSV parsing and typing, the costly
    part, so a few huge files are parsed in parallel too.  ``keep`` names
    columns of ``files`` that every row carries after ``file_id``.
    """
    lines = _exploded_lines(files, keep).filter(
        (F.col("_pos") >= head_lines) & (F.col("_pos") < F.col("_n") - tail_lines)
    )
    record = lines.repartition("file_id", "_pos").select(
        "file_id", *keep, csv_fields(F.col("_line"), len(REPORT_FIELDS)).alias("_r")
    )
    return record.select("file_id", *keep, *_bind("_r", REPORT_FIELDS))


def parse_reports_by_content(files: DataFrame) -> DataFrame:
    """Typed delivery rows of raw reports, keeping every line whose first CSV
    field is a valid 'yyyy-MM-dd' date.

    Needs no line positions, so it also works on line-split input read in
    parallel pieces (see ``read_report_lines``); head, header and total lines
    drop out because they do not start with a date.
    """
    lines = _exploded_lines(files).repartition("file_id", "_pos")
    return parse_report_lines(lines)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw report files under ``path``, read with the splittable
    text reader so one huge file is read by many tasks; ``file_id`` is the
    file's path."""
    raw = spark.read.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.regexp_replace("value", "\r$", "").alias("_line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with their place in the whole file:
    file_id (the file's path), _pos (from 0), _n (the file's lines) and _line.

    Large files are read in many pieces at once.  Every piece counts its lines;
    the counts of a file's earlier pieces, a small table, tell where its own lines
    stand.  Lines end at LF; a CR before it belongs to the line break.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("_piece"),
        # Ascends by one from line to line of a piece.
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    pieces = raw.groupBy("file_id", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    of_file = Window.partitionBy("file_id")
    before = of_file.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_lines").over(of_file)
    )
    return raw.join(pieces, ["file_id", "_piece"]).select(
        "file_id",
        (F.col("_before") + F.col("_id") - F.col("_first")).alias("_pos"),
        "_n",
        F.regexp_replace("value", "\r\\z", "").alias("_line"),
    )


def read_report_folder(
    spark: SparkSession, path: str, head_lines: int = REPORT_HEAD_LINES, tail_lines: int = REPORT_TAIL_LINES
) -> DataFrame:
    """Typed delivery rows of the raw report files under ``path``, by position
    like ``parse_delivery_reports``, but however large a single report is: no
    file is held as one value or read by one task."""
    lines = read_numbered_lines(spark, path).filter(
        (F.col("_pos") >= head_lines) & (F.col("_pos") < F.col("_n") - tail_lines)
    )
    record = lines.select("file_id", csv_fields(F.col("_line"), len(REPORT_FIELDS)).alias("_r"))
    return record.select("file_id", *_bind("_r", REPORT_FIELDS))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed delivery rows of ``(file_id, _line)`` lines that start with a
    valid date."""
    record = lines.select("file_id", csv_fields(F.col("_line"), len(REPORT_FIELDS)).alias("_r"))
    dated = record.filter(
        F.col("_r.c0").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parse_date(F.col("_r.c0")).isNotNull()
    )
    return dated.select("file_id", *_bind("_r", REPORT_FIELDS))


PLAN_FILE_FIELDS = [(f.name, f.dataType) for f in PLAN.fields]


def parse_plan_exports(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed plan rows of plan export files: the header line is skipped
    whatever its names, and fields bind by position.

    Lines are spread over all tasks before they are parsed, and ``keep`` names
    columns to carry, as in ``parse_delivery_reports``.
    """
    lines = _exploded_lines(files, keep).filter(F.col("_pos") >= 1)
    record = lines.repartition("file_id", "_pos").select(
        "file_id", *keep, csv_fields(F.col("_line"), len(PLAN_FILE_FIELDS)).alias("_r")
    )
    return record.select(
        "file_id",
        *keep,
        *[
            (F.nullif(F.col("_r.c1"), F.lit("")) if name == "month" else c)
            .alias(name)
            for (name, _), c in zip(PLAN_FILE_FIELDS, _bind("_r", PLAN_FILE_FIELDS))
        ],
    )


def landed_of_kind(landed: DataFrame, kind: str) -> DataFrame:
    """Landed files of one kind."""
    return landed.filter(F.col("kind") == kind)


def with_landing_day(files: DataFrame) -> DataFrame:
    """Landed files with ``landed_on``, the UTC day each landed."""
    return files.withColumn(LANDING_DAY, utc_date("landed_at"))


def validate_reports(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope checks of raw delivery reports, one verdict row per file.

    lines: line count; data_rows: lines - 13, at least 0; header_ok: line 12
    has 13 CSV fields, the first 'Date'; total_ok: at least 13 lines and the
    last line's first field starts with 'Grand Total'; totals_match: the total
    line's impressions (field 8) equal the data rows' sum, empty as 0, and
    every value parses.  Computed per file with array functions, so it needs
    neither an explode nor a shuffle.  ``keep`` names columns of ``files`` to
    return after the verdict.
    """
    lines = file_lines(F.col("content"))
    n = F.size(lines)
    header = F.try_element_at(lines, F.lit(REPORT_HEAD_LINES))
    last = F.try_element_at(lines, F.lit(-1))
    header_fields = F.size(F.split(F.regexp_replace(header, '"([^"]|"")*"', ""), ","))
    header_first = csv_fields(header, 1).getField("c0")
    total_first = csv_fields(last, 1).getField("c0")
    data = F.slice(
        lines, REPORT_HEAD_LINES + 1, F.greatest(n - (REPORT_HEAD_LINES + 1), F.lit(0))
    )
    imps = F.transform(data, lambda l: csv_fields(l, 8).getField("c7"))
    total_imps = csv_fields(last, 8).getField("c7")

    def value(x):
        return F.when(F.coalesce(x, F.lit("")) == "", F.lit(0).cast("bigint")).otherwise(parse_long(x))

    bad = F.exists(imps, lambda x: value(x).isNull())
    summed = F.aggregate(imps, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(value(x), F.lit(0)))
    total_ok = (n >= REPORT_HEAD_LINES + 1) & F.coalesce(total_first.startswith("Grand Total"), F.lit(False))
    header_ok = (n >= REPORT_HEAD_LINES) & F.coalesce(
        (header_fields == len(REPORT_FIELDS)) & (header_first == "Date"), F.lit(False)
    )
    match = total_ok & ~bad & F.coalesce(value(total_imps) == summed, F.lit(False))
    return files.select(
        "file_id",
        n.cast("int").alias("lines"),
        F.greatest(n - (REPORT_HEAD_LINES + 1), F.lit(0)).cast("int").alias("data_rows"),
        header_ok.alias("header_ok"),
        total_ok.alias("total_ok"),
        match.alias("totals_match"),
        *keep,
    )


def read_delivery_report(
    spark: SparkSession,
    path: str,
    head_lines: int = REPORT_HEAD_LINES,
    tail_lines: int = REPORT_TAIL_LINES,
    by_content: bool = False,
) -> DataFrame:
    """Typed delivery rows of the raw report files under ``path``.

    By default each file is read whole and its head and tail lines dropped
    by position.  ``by_content=True`` reads the files as splittable text, so
    a huge file is parsed by many tasks, and keeps the lines that start with
    a valid date instead.  ``file_id`` is the file's path.
    """
    if by_content:
        return parse_report_lines(read_report_lines(spark, path))
    return parse_delivery_reports(read_raw_files(spark, path), head_lines, tail_lines)


def read_plan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed plan rows of the plan export files under ``path`` (header line
    skipped, fields bound by position); ``file_id`` is the file's path."""
    return parse_plan_exports(read_raw_files(spark, path))
