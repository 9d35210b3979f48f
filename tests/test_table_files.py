"""What lands on storage: few files per partition, and CSV without loss."""

import os

from adrecon.sinks import csv, tables


def test_partitions_get_few_files_from_many_tasks(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id", "cast(id % 31 as int) AS day").repartition(16)
    for name, write in (("added", tables.append), ("replaced", tables.replace_partitions)):
        path = str(tmp_path / name)
        write(rows, path, ["day"])
        files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
        assert len(files) <= 40
        assert spark.read.parquet(path).count() == 20000


def test_csv_round_trip_keeps_empty_strings_and_nulls(spark, tmp_path):
    texts = ["", None, " ", '"', '""', "a,b", "line\nbreak", " padded ", "NULL", "\\", '\\"']
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, a string, b string")
    csv.export_csv(rows, str(tmp_path / "out"))
    back = csv.read_csv(spark, str(tmp_path / "out"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
