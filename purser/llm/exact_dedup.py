"""Exact deduplication by deterministic naming (after Karp, Miller and Rosenberg, 1972), using only the DataFrame API.

Texts are split into blocks, and each distinct block is assigned an integer ID (the `name` column) by sorting.
Adjacent IDs are paired and each pair is assigned an ID in the same way, until one ID remains per document. Hashes
only select the sort bucket; IDs come from comparing the actual values, so hash collisions cannot cause false matches.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    rank,
    row_number,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from purser.llm.corpus import deduplicate_by_id, text_or_empty
from purser.operators.joins import lookup_join
from purser.operators.skew import HotKeys
from purser.workspace import stage

# Number of buckets that values are sorted within. A value's ID is its rank in the bucket * SORT_BUCKETS + the bucket.
SORT_BUCKETS = 2**24


def assign_text_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Assign each of `docs` (doc_id, text) a (`level`, `name`) key that matches if and only if the texts are equal.

    The text is shuffled once, in blocks. Each subsequent level shuffles half as many integers as the previous one,
    and only for documents that still have multiple IDs. IDs are not comparable across calls.
    """
    binary_docs = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty().cast("binary")
    )
    width = greatest(ceil(octet_length("text") / block_bytes).cast("int"), lit(1))
    exploded = binary_docs.select(
        "*", width.alias("width"), explode(sequence(lit(0), width - 1)).alias("place")
    )
    block = substring("text", col("place") * block_bytes + 1, block_bytes)
    levels = [
        _assign_value_ids(
            exploded.select("doc_id", "place", "width", block.alias("value"))
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_value_ids(stage(_pair_adjacent_ids(levels[-1].filter("width > 1"))))
        )
    final_ids = (
        level_ids.filter("width = 1").select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, final_ids)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group `docs` (doc_id, text) by identical text. Returns doc_id, keep_id, group_size and kept for each document.

    The document with the largest ID in each group is kept. Null and empty texts form one group. Texts are compared
    in full, without normalisation. Duplicate IDs are resolved by `deduplicate_by_id`. Extra columns are ignored,
    and empty input returns no rows.
    """
    group_keys = ["level", "name"]
    ids = assign_text_ids(docs, block_bytes)
    groups = stage(
        ids.groupBy(*group_keys).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    joined = HotKeys.from_sizes(groups, group_keys, "group_size").join(
        ids, groups, ["doc_id"]
    )
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _assign_value_ids(rows: DataFrame) -> DataFrame:
    """Replace `value` with an integer ID in the `name` column.

    A hot value is salted across several buckets and gets a different ID in each. These IDs are reconciled by
    comparing one representative (`witness`) per ID and using the smallest ID of each value as the canonical one.
    """
    hot_keys = HotKeys.of(rows, ["value"])
    salted = hot_keys.salted(rows, ["doc_id", "place"])
    bucketed = salted.withColumn(
        "bucket", pmod(xxhash64("value", "_salt"), lit(SORT_BUCKETS))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    value_id = dense_rank().over(bucket_window).cast("long") * SORT_BUCKETS + col(
        "bucket"
    )
    is_representative = (col("_salt") > 0) & (
        row_number().over(bucket_window) == rank().over(bucket_window)
    )
    representative = when(is_representative, col("value"))
    ids = stage(
        bucketed.select(
            "doc_id",
            "place",
            "width",
            value_id.alias("name"),
            representative.alias("witness"),
        )
    )
    if hot_keys.parts is None:
        return ids.drop("witness")
    canonical_id = F.min("name").over(Window.partitionBy("witness"))
    id_mapping = ids.filter("witness IS NOT NULL").select(
        "name", canonical_id.alias("smallest")
    )
    merged = lookup_join(ids.drop("witness"), id_mapping, ["name"])
    return merged.select(
        "doc_id", "place", "width", coalesce("smallest", "name").alias("name")
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair the IDs at positions 0 and 1, 2 and 3, etc. An unpaired last ID is padded with 0, which is never an ID."""
    pairs = ids.groupBy(
        "doc_id", shiftright("place", 1).alias("pair"), shiftright(col("width") + 1, 1)
    )
    pair_ids = [
        F.max(when(col("place") % 2 == parity, col("name")).otherwise(0))
        for parity in (0, 1)
    ]
    return pairs.agg(array(*pair_ids)).toDF("doc_id", "place", "width", "value")
