"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from purser.workspace import create_local_df

# Keys with fewer rows than this do not benefit from salting.
MIN_PART_ROWS = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The keys whose row count exceeds half an average shuffle partition, with the number of salt buckets for each.

    There are at most two such keys per shuffle partition, and only their hashes are stored. This bounds the data
    collected and broadcast, regardless of table size.
    """

    keys: tuple[str, ...]
    parts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key. Scans `rows` twice, so it should be persisted or cheap to read."""
        key_counts = rows.groupBy(xxhash64(*keys)).agg(count("*").alias("size"))
        return cls._above_share(key_counts, keys, rows.count())

    @classmethod
    def from_sizes(
        cls, key_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys":
        """Detect hot keys from precomputed counts: one row per key, with its row count in `count_col`."""
        total_rows = key_counts.agg(F.sum(count_col)).first()[0] or 0
        return cls._above_share(
            key_counts.select(xxhash64(*keys), col(count_col).alias("size")),
            keys,
            total_rows,
        )

    @classmethod
    def _above_share(
        cls, key_counts: DataFrame, keys: Sequence[str], total_rows: int
    ) -> "HotKeys":
        spark = key_counts.sparkSession
        rows_per_salt = max(
            total_rows // (2 * get_shuffle_partitions(spark)), MIN_PART_ROWS
        )
        hot_keys = [
            (key_hash, size // rows_per_salt + 1)
            for key_hash, size in key_counts.filter(
                col("size") > rows_per_salt
            ).collect()
        ]
        return cls(
            tuple(keys),
            (
                create_local_df(spark, hot_keys, "_hot_key long, _parts long")
                if hot_keys
                else None
            ),
        )

    def salted(self, rows: DataFrame, spread: Sequence[str]) -> DataFrame:
        """Add `_salt`: a 1-based bucket hashed from the `spread` columns for hot keys, and 0 for all other keys."""
        salt = pmod(xxhash64(*spread), col("_parts")) + 1
        return (
            self._with_parts(rows)
            .withColumn("_salt", coalesce(salt, lit(0)))
            .drop("_parts")
        )

    def replicated(self, table: DataFrame) -> DataFrame:
        """Add `_salt` to the other side of the join, replicating each hot key's rows once per salt bucket."""
        salts = coalesce(sequence(lit(1), col("_parts")), array(lit(0)))
        return (
            self._with_parts(table).withColumn("_salt", explode(salts)).drop("_parts")
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        spread: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on the keys, salting hot keys in `rows` and replicating the matching rows of `table`."""
        return (
            self.salted(rows, spread)
            .join(self.replicated(table), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self.parts is None:
            return df.withColumn("_parts", lit(None).cast("long"))
        return df.join(
            broadcast(self.parts), xxhash64(*self.keys) == col("_hot_key"), "left"
        ).drop("_hot_key")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys in `rows` and join to `table` with those keys salted. See `HotKeys`."""
    return HotKeys.of(rows, keys).join(rows, table, spread, how)
