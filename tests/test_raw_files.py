"""Raw report files in a folder: whole-file reading, splittable line
reading, and a stream over the folder, each against plain-Python parsing of
the same text."""

import os
from datetime import date

import brute
import pyspark.sql.functions as F
import pytest
from conftest import bag
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from adrecon.schemas import REPORT_ROWS
from adrecon.sources import landed
from adrecon.sources.tables import as_declared
from adrecon.storage import new_run_dir
from adrecon.streaming import reports as report_streams
from adrecon.streaming.sources import raw_file_stream


def write_reports(folder, tables_dir, newline=True):
    """Write every landed delivery report of ``tables_dir`` as its own file."""
    os.makedirs(folder)
    expected = []
    for f in brute.table(tables_dir, "landed_files"):
        if f["kind"] != "delivery_report":
            continue
        path = os.path.join(folder, "report_{0}.csv".format(f["file_id"]))
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f["content"])
        lines = brute.lines_of(f["content"])
        uri = "file:" + path
        expected += [(uri, *brute.bind(l, brute.REPORT_TYPES)) for l in lines[12 : len(lines) - 1]]
    return expected


def rows(df):
    return bag(tuple(r) for r in df.collect())


def test_folder_of_reports_read_whole(spark, odd):
    folder = os.path.join(new_run_dir(spark, "t-raw"), "landing")
    expected = write_reports(folder, odd)
    parsed = landed.parse_delivery_reports(landed.read_raw_files(spark, folder))
    assert rows(parsed) == bag(expected)


def test_splittable_reader_matches_whole_file_reader(spark, odd):
    folder = os.path.join(new_run_dir(spark, "t-raw-lines"), "landing")
    expected = write_reports(folder, odd)
    by_lines = landed.parse_report_lines(landed.read_report_lines(spark, folder))
    # The line reader keeps lines that start with a date; on these files that
    # is exactly the data rows.
    assert rows(by_lines) == bag(expected)


def test_raw_folder_stream_adds_each_file_once(spark, odd):
    run = new_run_dir(spark, "t-raw-stream")
    folder, target, ckpt = (os.path.join(run, p) for p in ("landing", "reports", "ckpt"))
    expected = write_reports(folder, odd)
    for _ in range(2):
        stream = raw_file_stream(spark, folder, 2)
        report_streams.ingest_report_stream(stream, target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    assert got.columns == REPORT_ROWS.fieldNames() + [landed.LANDING_DAY]
    got = got.drop(landed.LANDING_DAY)
    assert rows(got) == bag(expected)


def test_reports_read_by_position_in_pieces(spark, tmp_path):
    """Made-up reports cut at every few bytes, within line ends and characters."""
    head = "".join("head %d é\r\n" % i for i in range(12))
    data = ["2024-01-%02d,1,Ü%d,%d.0,\"p, q\",CPM,1.5,10,,1,2,3,0.25" % (i % 40, i, i) for i in range(60)]
    texts = {
        "crlf": head + "\r\n".join(data) + "\r\nGrand Total:\r\n",
        "lf": head.replace("\r", "") + "\n".join(data[:5] + [""]) + "\n\n2024-01-01,last line",
        "short": head + "Grand Total:",
        "empty": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = spark.createDataFrame(list(texts.items()), "file_id string, content string")
    want = rows(landed.parse_delivery_reports(files))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (37, 256, 100_000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            found = landed.read_report_folder(spark, str(tmp_path))
            assert rows(found.withColumn("file_id", F.regexp_extract("file_id", "[^/]+$", 0))) == want
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_rows_of_a_database_get_the_declared_types(spark):
    schema = StructType([StructField("id", LongType()), StructField("Day", DateType()), StructField("name", StringType())])
    source = spark.sql("SELECT 'x' AS extra, timestamp'2024-02-03 00:00:00' AS DAY, cast(7 AS decimal(20, 0)) AS ID, 'a ' AS Name")
    found = as_declared(source, schema)
    assert found.dtypes == spark.createDataFrame([], schema).dtypes
    assert [tuple(row) for row in found.collect()] == [(7, date(2024, 2, 3), "a ")]
    with pytest.raises(ValueError):
        as_declared(source.drop("DAY"), schema)


def test_lines_of_one_plan_export_are_parsed_by_many_tasks(spark):
    # Made-up export: a header and 1,000 numbered plan rows, some lines ended by CRLF.
    lines = ["2024-01-31,Jan-2024,,,,p{0},,,,,{0},1.5,,".format(i) for i in range(1000)]
    text = "header\r\n" + "".join(line + ("\r\n" if i % 2 else "\n") for i, line in enumerate(lines))
    files = spark.createDataFrame([(1, text)], "file_id long, content string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = landed.parse_plan_exports(files)
        found = rows.select("adserver_placement_id", "placement", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((row[0], row[1]) for row in found) == [(i, "p{0}".format(i)) for i in range(1000)]
    assert len({row["task"] for row in found}) > 1


def test_line_breaks(spark):
    texts = {"": [], "\n": [""], "a": ["a"], "a\r": ["a\r"], "a\r\r\nb\n": ["a\r", "b"], "a\n\r\nb\r\n": ["a", "", "b"]}
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    found = landed._exploded_lines(files).select("file_id", "_pos", "_n", "_line").collect()
    assert sorted(map(tuple, found)) == [
        (i, place, len(lines), line) for i, lines in enumerate(texts.values()) for place, line in enumerate(lines)
    ]
