"""Standard CSV export and read-back.

Spark's CSV writer escapes with a backslash and trims blanks by default; the
options here give RFC-4180 style files instead: double-quote quoting with
doubled inner quotes, no trimming, NULL as an empty field and the empty
string as a quoted empty field, dates as yyyy-MM-dd, UTF-8.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# Spark reads a quoted empty field as ``emptyValue`` and then turns whatever
# equals ``nullValue`` into NULL, so an empty string needs a stand-in.
EMPTY_MARK = "\uf8ffempty\uf8ff"
READ_OPTIONS = dict(CSV_OPTIONS, emptyValue=EMPTY_MARK, multiLine="true", mode="FAILFAST")


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files with a header into the new folder ``path``.

    The folder must not exist.  ``single_file=True`` funnels the rows through
    one task to produce one file; only use it for results known to be small.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``export_csv`` back with a declared schema;
    empty strings and NULLs come back as they were."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    texts = [field.name for field in schema.fields if isinstance(field.dataType, StringType)]
    return rows.withColumns({name: F.when(F.col(name) == EMPTY_MARK, "").otherwise(F.col(name)) for name in texts})
