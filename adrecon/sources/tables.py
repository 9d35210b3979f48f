"""Stored tables and the planning system's placement view.

The planning view lives in a remote database.  ``read_planning_view`` reads
it over JDBC in parallel ranges of a numeric column, with the client, medium
and month conditions handed to the database as a WHERE clause, so only the
scoped rows cross the network.  Rows whose split column is NULL are read by
the first range, so the result does not depend on the ranges.  Credentials
come from the caller.  The same function reads a Parquet copy of the view,
where the conditions become Parquet filters.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrecon.operators.plan import INTERACTIVE, scope_placements
from adrecon.schemas import PLACEMENTS
from adrecon.storage import materialize


def as_declared(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``, in its order and types.

    Databases name columns in their own letter case, return whole numbers as
    decimals and dates as timestamps, and may have more columns.
    """
    names = {name.lower(): name for name in rows.columns}
    missing = [field.name for field in schema.fields if field.name.lower() not in names]
    if missing:
        raise ValueError("the source lacks the columns " + ", ".join(missing))
    return rows.select(
        *[F.col("`{0}`".format(names[f.name.lower()])).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_stored_table(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """All rows of a stored table with the columns and types of ``schema``;
    ``options`` are those of ``read_source``."""
    return as_declared(read_source(spark, source, schema, fmt, **options), schema)


def read_source(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    table: str | None = None,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 1,
    **jdbc_options,
) -> DataFrame:
    """All rows of a stored table as the source returns them: a Parquet path,
    or a JDBC URL with ``fmt='jdbc'`` and the table's name in ``table``.

    With ``num_partitions`` above 1 the database is read in that many ranges
    of ``partition_column`` at once.  The bounds only shape the ranges: rows
    outside them, or with NULL in the column, are read too.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(source).select(*schema.fieldNames())
    if fmt != "jdbc":
        raise ValueError("fmt must be 'parquet' or 'jdbc'")
    reader = spark.read.format("jdbc").option("url", source).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if num_partitions > 1:
        if partition_column is None or lower_bound is None or upper_bound is None:
            raise ValueError("parallel reads need partition_column, lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.options(**jdbc_options).load()


def same_text(column: str, value: str) -> Column:
    """Whether a text column equals ``value`` byte for byte.  A database may
    ignore case or blanks in comparisons pushed down to it; comparing bytes
    is not pushed down, so Spark itself decides."""
    return F.encode(column, "UTF-8") == F.encode(F.lit(value), "UTF-8")


def read_planning_view(
    spark: SparkSession,
    source: str,
    client: str,
    since: date,
    media: str = INTERACTIVE,
    fmt: str = "parquet",
    partition_column: str = "placement_key",
    snapshot: bool = True,
    **options,
) -> DataFrame:
    """Scoped placement rows (client, medium, months from ``since``) of the
    planning view at ``source``; ``options`` are those of
    ``read_source``.

    The plan is built from the scoped rows twice (packages and the rest).
    A live database could change between those reads, so with ``snapshot``
    the JDBC rows are read once and kept as a reliable checkpoint in the
    shared checkpoint folder; both reads then see the same rows.
    """
    view = read_source(spark, source, PLACEMENTS, fmt, partition_column=partition_column, **options)
    # Plain comparisons, so that the source can filter by them.
    scoped = scope_placements(view, client, since=since, media=media)
    if fmt == "parquet":
        return scoped
    exact = scoped.filter(same_text("client_name", client) & same_text("media_name", media))
    typed = as_declared(exact, PLACEMENTS)
    return materialize(typed) if snapshot else typed
