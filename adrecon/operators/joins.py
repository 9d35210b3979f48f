"""Left joins that keep NULL keys from piling into one shuffle partition.

A shuffle join hashes every NULL key to the same partition.  Standalone plan
rows all carry a NULL package id, so a plain outer join would send all of
them to one task.  Rows with a NULL key can never match, so their join key
gets an extra salt: a hash of the whole row, modulo ``NULL_KEY_SPREAD``.
Matchable rows and every right row carry salt 0.  The join stays one pass
(no split and union, which would compute the left side twice), NULL-key
rows spread over many partitions, and the salt is deterministic, so a
recomputed partition after a lost executor is identical.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partitions that rows with a NULL join key are spread over.
NULL_KEY_SPREAD = 64


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, pairs) -> DataFrame:
    """Left outer equi-join of ``left`` and ``right`` on ``pairs`` of
    ``(left_column, right_column)`` names, with NULL left keys salted.

    Equivalent to ``left.join(right, cond, 'left')``.  Column names of the
    two sides must not clash.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(l).isNull() for l, _ in pairs])
    salt = F.when(
        any_null, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_SPREAD))
    ).otherwise(F.lit(0).cast("bigint"))
    salted_left = left.withColumn("_null_salt", salt)
    # Always 0, but not a literal: a constant join key would be folded away
    # by the optimizer and the salt would no longer be part of the shuffle key.
    zero = F.pmod(F.xxhash64(*[F.col(r) for _, r in pairs]), F.lit(1))
    salted_right = right.withColumn("_null_salt_r", zero)
    cond = reduce(
        lambda a, b: a & b,
        [salted_left[l] == salted_right[r] for l, r in pairs]
        + [salted_left["_null_salt"] == salted_right["_null_salt_r"]],
    )
    return salted_left.join(salted_right, cond, "left").drop("_null_salt", "_null_salt_r")
