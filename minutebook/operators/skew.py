"""Salted joins for skewed data, where one key may account for most of the table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The salts used by a group are stored as a bitmask in a single long.
_SALT_BUCKETS = 64


class SaltedGroups:
    """Aggregate and join by ``key`` without shuffling all rows of a key into one partition.

    Summaries are pre-aggregated. To join them back, rows are salted by a hash of ``salt_cols``, and each summary is
    replicated only for the salts its group uses. Adaptive query execution splits any partitions that remain skewed.
    """

    def __init__(self, df: DataFrame, key: str, *salt_cols: str) -> None:
        self._rows = df
        self._key = key
        self._salt = F.pmod(F.xxhash64(*salt_cols), F.lit(_SALT_BUCKETS)).cast("int")

    def agg(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result can be filtered or extended, then passed to :meth:`join`."""
        salt_mask = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), self._salt)
        )
        return self._rows.groupBy(self._key).agg(salt_mask.alias("salts"), *aggregates)

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's ``summary`` on key and salt."""
        salt_col = temp_column_name()
        used_salts = F.filter(
            F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
            lambda bit: F.getbit("salts", bit) == 1,
        )
        replicated_df = summary.withColumn(salt_col, F.explode(used_salts)).drop(
            "salts"
        )
        return (
            self._rows.withColumn(salt_col, self._salt)
            .join(replicated_df, [self._key, salt_col], how)
            .drop(salt_col)
        )

    def annotate(self, *aggregates: Column) -> DataFrame:
        """Add group-level ``aggregates`` to each row, like a window partitioned by the key."""
        return self.join(self.agg(*aggregates))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Inner-join the rows to ``lookup_df`` on the key."""
        return self.join(self.agg().join(lookup_df, self._key))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"
