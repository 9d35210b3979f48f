"""Intermediate tables of one job, kept in the session's shared folder."""

import atexit

from pyspark.sql import DataFrame

from adrecon.storage import new_run_dir


def _remove(target, conf) -> None:
    target.getFileSystem(conf).delete(target, True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table and read back.

    Later steps read only the columns they need and know the table's size, and
    a lost executor costs none of the work done so far.  The table is removed
    when the driver program ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "staged")
    df.write.parquet(path)
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    atexit.register(_remove, target, context._jsc.hadoopConfiguration())
    return spark.read.schema(df.schema).parquet(path)
