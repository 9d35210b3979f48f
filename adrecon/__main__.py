"""Run one job over a folder of tables and write its result as Parquet.

    python -m adrecon costing.cost_match /data/tables /data/out/cost_match
    python -m adrecon loads.daily_refresh /data/tables /data/out/refresh --conf spark.checkpoint.dir=s3://bucket/ckpt

The job is ``<module>.<function>`` of ``adrecon.plans``; the output folder
must not exist yet.
"""

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m adrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in adrecon.plans, e.g. costing.cost_match")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as module.function")
    job = getattr(importlib.import_module("adrecon.plans." + module_name), function_name)

    builder = SparkSession.builder.appName("adrecon " + args.job)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
