"""Weighted mixing of sources, interleaved so that any contiguous range also approximates the target weights.

Each source's documents are shuffled and split into blocks with a fixed word count. Slot i of the mix is assigned to the
source whose cumulative weight interval contains the i-th van der Corput point, and a source's k-th slot holds its k-th
block. The first 2^m points cover all multiples of 2^-m, so with weights measured in whole blocks each source gets
exactly one slot per block. Sources stay in a DataFrame throughout, so there is no limit on their number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    conv,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    nanvl,
    reverse,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from purser.llm.corpus import deduplicate_by_id, word_count
from purser.llm.shuffles import with_exclusive_prefix_sum
from purser.operators.ordering import with_row_numbers
from purser.operators.skew import salted_join, get_shuffle_partitions
from purser.workspace import stage


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return doc_id, source and word count (`size`, 0 for null text) for `docs`, after `deduplicate_by_id`."""
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    return stage(docs.select("doc_id", "source", word_count().alias("size")))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return each source's total word count as `source_size`. Null is treated as a separate source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to the sources in code point order, nulls last."""
    weight_idx = ((col("row_no") - 1) % len(weights)).cast("int")
    weight = get(array(*(lit(float(weight)) for weight in weights)), weight_idx)
    return (
        with_row_numbers(sources, ["source"])
        .withColumn("weight", weight)
        .drop("row_no")
    )


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate `share` of the total word count across `sources` (source, source_size, weight), adding `target`.

    Each target is capped at `max_epochs` times the source's size. The excess is redistributed by weight among the
    remaining sources until no cap is exceeded. If every source is capped, the mix is smaller than requested. Null,
    NaN and negative weights are treated as 0.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = stage(sources.select("source", "source_size", weight.alias("weight")))
    cap = (col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_ratio = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_ratio is None or next_ratio <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_ratio


def build_mix_schedule(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the schedule that mixes `sizes` (doc_id, source, size) to `targets`, with one row per document segment.

    A segment covers words [`word_start`, `word_end`) of `doc_id` in the given `epoch` of its source, and starts at
    `offset` within the block of `slot`. Sort by slot and offset to get the mix order. Slot numbers are not
    contiguous. Each source contributes its target rounded to a whole word, so its last block may be partial. Each
    epoch is shuffled independently.

    Empty documents and sources without a target produce no segments, and a long document spans multiple blocks.
    The result is deterministic for a given input and seed, regardless of partitioning. Extra columns are ignored,
    and empty input returns no rows.
    """
    quota = F.round("target").cast("long")
    quotas = targets.select(
        _null_safe_source_key(), "source_size", quota.alias("quota")
    ).filter("quota > 0")
    segments = _pieces(
        sizes.select(_null_safe_source_key(), "doc_id", "size").filter("size > 0"),
        quotas,
        block_words,
        seed,
    )
    slots = _assign_slots(
        quotas.select("key", _ceil_div("quota", lit(block_words)).alias("blocks"))
    )
    return segments.join(slots, ["key", "block"]).select(
        "slot", "offset", "key.source", "doc_id", "epoch", "word_start", "word_end"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each document with its size, source size, source target and words sampled across epochs (`taken`)."""
    sampled_words = segments.groupBy("doc_id").agg(
        F.sum(col("word_end") - col("word_start")).alias("taken")
    )
    source_targets = targets.select(_null_safe_source_key(), "source_size", "target")
    enriched = salted_join(
        sizes.select("*", _null_safe_source_key()),
        source_targets,
        ["key"],
        ["doc_id"],
        "left",
    )
    with_counts = enriched.join(sampled_words, "doc_id", "left").fillna({"taken": 0})
    return with_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def select_whole_documents(sizes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the mix as whole documents: a row per doc_id and epoch, with its first segment's `place` (slot, offset).

    The document truncated by each source's target is included only if at least half of it was sampled.
    """
    doc_epochs = segments.groupBy("doc_id", "epoch").agg(
        F.min(struct("slot", "offset")).alias("place"), F.max("word_end").alias("taken")
    )
    return (
        doc_epochs.join(sizes, "doc_id")
        .filter("2 * taken >= size")
        .select("doc_id", "place")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to use as a join key, so that null sources match each other."""
    return struct("source").alias("key")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: str, divisor: Column) -> Column:
    return _int_div(col(dividend) + divisor - 1, divisor)


def _pieces(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split them into segments at block boundaries."""
    epochs = sequence(lit(0), _ceil_div("quota", col("source_size")) - 1)
    doc_epochs = salted_join(sizes, quotas, ["key"], ["doc_id"]).withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = stage(
        doc_epochs.withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    offsets = with_exclusive_prefix_sum(
        doc_epochs, "start", col("size"), ["key", "epoch"], ["lot", "doc_id"]
    )
    offsets = offsets.withColumn(
        "start", col("epoch") * col("source_size") + col("start")
    ).filter("start < quota")

    start = col("start")
    end = least(col("start") + col("size"), col("quota"))
    width = lit(block_words)
    segments = offsets.withColumn(
        "block", explode(sequence(_int_div(start, width), _int_div(end - 1, width)))
    )
    block_start = col("block") * width
    return segments.select(
        "key",
        "block",
        "doc_id",
        "epoch",
        (greatest(start, block_start) - block_start).alias("offset"),
        (greatest(start, block_start) - start).alias("word_start"),
        (least(end, block_start + width) - start).alias("word_end"),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign slots to `sources` (key, blocks), with each slot's rank within its source as `block`.

    The van der Corput points are scaled to integers, so a slot's point is its bit-reversed slot number. Slots whose
    point falls beyond the last source's interval are unused. Points and intervals are binned by `cell`, which turns
    the range join into an equi-join.
    """
    spark = sources.sparkSession
    hashed_sources = sources.withColumn("lot", xxhash64("key"))
    intervals = stage(
        with_exclusive_prefix_sum(
            hashed_sources, "first", col("blocks"), [], ["lot", "key"]
        )
    )
    bits = max(((intervals.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length(), 1)
    bin_bits = bits // 2
    last_point = col("first") + col("blocks") - 1
    bins = sequence(shiftright("first", bin_bits), shiftright(last_point, bin_bits))

    point = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = (
        spark.range(0, 2**bits, 1, get_shuffle_partitions(spark))
        .toDF("slot")
        .withColumn("point", point)
    )
    joined = points.withColumn("cell", shiftright("point", bin_bits)).join(
        intervals.withColumn("cell", explode(bins)), "cell"
    )
    assigned_slots = joined.filter(
        col("point").between(col("first"), last_point)
    ).select("key", "slot")
    return with_exclusive_prefix_sum(
        assigned_slots, "block", lit(1), ["key"], ["slot"], bits
    )
