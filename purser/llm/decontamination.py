"""Detect benchmark passages in training text with spaced seeds, using only DataFrame operations.

A seed is the hash of the tokens at the 1 positions of a mask (Ma, Tromp and Li, 2002), so it tolerates substitutions at
the 0 positions. Training and benchmark seeds are joined, and each hit is verified by comparing its context tokens.

A hot seed, such as one in a question stem shared by many items, would join every hit to all of those items. Hot seeds
are therefore extended, on both sides of the join, with each combination of context tokens that would verify them, so
that hits join only to the items they overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from purser.llm.corpus import UNSPACED_SCRIPT_RANGES, deduplicate_by_id
from purser.llm.shuffles import bloom_filter_rows
from purser.operators.joins import lookup_join, null_safe_inner_join
from purser.operators.skew import salted_join
from purser.workspace import materialize, stage

_LETTER = r"\p{L}\p{M}\p{N}"
_UNSPACED = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_SCRIPT_RANGES
)

# Tokens are lowercased runs of letters, marks and digits, so matching ignores formatting and punctuation. In scripts
# without spaces, each character is a token. The first alternative is only a fast path for ASCII words.
TOKEN_PATTERN = rf"[a-z0-9]++(?![^\x00-\x7F])|[{_LETTER}&&[^{_UNSPACED}]]++|[{_LETTER}]"

# Maximum number of passages compared per hit. Seeds that occur in more passages are extended, with no loss of recall.
PASSAGES_PER_SEED = 32

# Maximum rows in the broadcast Bloom filter of benchmark seeds: 64 MiB of values, enough for 8 million benchmark words.
SEED_FILTER_WORDS = 2**22


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed `masks` that detect overlaps: a `window` of aligned tokens with at most `substitutions` mismatches.

    The masks must be lossless: for any placement of the substitutions, at least one mask must still match. The default
    pair achieves this with six tokens per seed, whereas contiguous n-grams could be at most four tokens long.
    """

    masks: tuple[str, ...] = ("11010111", "11110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if self.margin + self.window > 62:
            raise ValueError(
                "the tokens around a hit must fit the bits of one integer; choose a shorter window"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def margin(self) -> int:
        """Maximum number of tokens between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))

    @property
    def agreeing(self) -> int:
        """Minimum number of matching tokens required in a window."""
        return self.window - self.substitutions

    def extensions(self, mask: str) -> list[int]:
        """Return a bitmask for each minimal set of context positions that verifies a hit of `mask` if they match."""
        seed_positions = {self.margin + offset for offset in _mask_offsets(mask)}
        windows = (
            set(range(start, start + self.window)) for start in range(self.margin + 1)
        )
        position_sets = (
            window.difference(mismatches)
            for window in windows
            if window >= {self.margin, self.margin + len(mask) - 1}
            for mismatches in combinations(window - seed_positions, self.substitutions)
        )
        return sorted(
            {
                sum(1 << position for position in positions)
                for positions in position_sets
            }
        )


class SharedPassages(NamedTuple):
    """Document-to-item matches, normalised into two tables to stay small when many of each share a passage.

    `held` has doc_id, passage, and the `start` and `end` token offsets of a verified seed in the document. `members`
    has passage, item_id, and `item_start`, the token offset of that seed in the item.
    """

    held: DataFrame
    members: DataFrame


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> SharedPassages:
    """Find the passages that `docs` (doc_id, text) share with `benchmark` (item_id, text).

    Items with fewer than `family.agreeing` tokens are matched exactly and in full, even if they are a single token.
    Remove items such as a bare "yes" from the benchmark unless every text containing them should count as a match.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate items count once, and
    items with a null id are treated like any other. Documents are deduplicated with `deduplicate_by_id`. Extra columns
    are ignored, and empty input on either side returns no rows.

    The corpus is scanned once. Its seeds go through a size-bounded Bloom filter before anything is staged or shuffled,
    and the join is salted to handle skew from passages that occur in many documents.
    """
    return _match_passages(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, family
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Expand `find_shared_passages` to one row per document, item and alignment.

    Returns doc_id, item_id, item_start, start and end.
    """
    doc_passages, item_passages = map(
        stage, find_shared_passages(docs, benchmark, family)
    )
    alignments = null_safe_inner_join(doc_passages, item_passages, ["passage"]).groupBy(
        "doc_id", "item_id", expr("start - item_start AS shift")
    )
    bounds = (
        F.min("item_start").alias("item_start"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return alignments.agg(*bounds).drop("shift")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Aggregate `find_shared_passages` to one row per document, including uncontaminated documents.

    Returns doc_id, contaminated, `n_overlaps` (the number of disjoint spans covered by verified seeds) and
    `longest_overlap` (in tokens).
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    is_new_span = col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        _match_passages(docs, benchmark, family)
        .held.select("doc_id", "start", "end", is_new_span.alias("opens"))
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(expr("bigint(max(end) - min(start)) AS length"))
    )
    totals = merged_spans.groupBy("doc_id").agg(
        count("*").alias("n_overlaps"), F.max("length").alias("longest_overlap")
    )
    flagged = docs.select("doc_id").join(totals, "doc_id", "left").fillna(0)
    return flagged.selectExpr(
        "doc_id", "n_overlaps > 0 AS contaminated", "n_overlaps", "longest_overlap"
    )


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> SharedPassages:
    context = array(
        *(
            get("tokens", col("place") + offset)
            for offset in range(-family.margin, family.window)
        )
    )
    seed_columns = "place", "mask", "span", "seed", context.alias("around")
    masks = [*family.masks, *("1" * length for length in range(1, family.agreeing))]
    is_spaced = col("mask") < len(family.masks)
    is_long = size("tokens") >= family.agreeing
    all_item_seeds = _extract_seeds(
        benchmark.select("item_id", "text"), masks, range(len(masks))
    )
    eligible_seeds = all_item_seeds.filter(
        when(is_spaced, is_long).otherwise(col("span") == size("tokens"))
    )
    item_seeds = stage(eligible_seeds.select("item_id", *seed_columns))

    used_mask_ids = sorted(
        row.mask for row in item_seeds.select("mask").distinct().collect()
    )
    candidates = bloom_filter_rows(
        _extract_seeds(docs, masks, used_mask_ids or [0]),
        item_seeds,
        "seed",
        SEED_FILTER_WORDS,
    )
    hits = stage(candidates.select("doc_id", *seed_columns))
    passage_counts = item_seeds.groupBy("seed").agg(
        count_distinct("around").alias("crowd")
    )
    hot_seeds = materialize(passage_counts.filter(col("crowd") > PASSAGES_PER_SEED))
    if not hot_seeds.isEmpty():
        item_seeds = stage(_extend_hot_seeds(item_seeds, hot_seeds, family))
        hits = stage(
            bloom_filter_rows(
                _extend_hot_seeds(hits, hot_seeds, family),
                item_seeds,
                "seed",
                SEED_FILTER_WORDS,
            )
        )

    item_passages = item_seeds.withColumn(
        "passage", xxhash64("seed", col("around").cast("string"))
    )
    passages = item_passages.selectExpr(
        "seed", "passage", "around AS item_tokens"
    ).distinct()
    compared = salted_join(hits, passages, ["seed"], ["doc_id", "place"]).withColumn(
        "agreement", _token_match_bitmask(family)
    )
    verified = compared.filter(
        _max_window_matches(family)
        >= when(is_spaced, family.agreeing).otherwise(col("span"))
    )
    doc_passages = verified.selectExpr(
        "doc_id", "passage", "place AS start", "place + span AS end"
    )
    return SharedPassages(
        doc_passages,
        item_passages.selectExpr(
            "passage", "item_id", "place AS item_start"
        ).distinct(),
    )


def _extract_seeds(
    texts: DataFrame, masks: Sequence[str], mask_ids: Sequence[int]
) -> DataFrame:
    """Return one row per token position and selected `mask` that fits there, with the mask's `span` and its `seed`.

    The outer explode stops Spark from tokenising a second time just to filter out texts with no tokens.
    """
    words = regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    tokenised = texts.withColumn(
        "tokens", transform(words, lambda word: xxhash64(word))
    ).drop("text")
    exploded = tokenised.select("*", posexplode_outer("tokens").alias("place", "token"))

    def hash_seed(mask_id: int) -> Column:
        seed_tokens = (
            get("tokens", col("place") + offset)
            for offset in _mask_offsets(masks[mask_id])
        )
        return when(
            col("place") + len(masks[mask_id]) <= size("tokens"),
            xxhash64(lit(mask_id), *seed_tokens),
        )

    seeds = exploded.select(
        "*", posexplode(array(*map(hash_seed, mask_ids))).alias("mask", "seed")
    ).dropna(subset="seed")
    mask_lookups = {
        "mask": list(mask_ids),
        "span": [len(masks[mask_id]) for mask_id in mask_ids],
    }
    return seeds.withColumns(
        {name: get(lit(values), "mask") for name, values in mask_lookups.items()}
    )


def _extend_hot_seeds(
    seeds: DataFrame, hot_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Replace each hot seed with its extensions, nulling out the context tokens that each extension does not use."""
    extensions_sql = ", ".join(
        f"array({', '.join(f'{bits}L' for bits in family.extensions(mask))})"
        for mask in family.masks
    )
    annotated = lookup_join(seeds, hot_seeds, ["seed"]).withColumn(
        "present", _token_match_bitmask(family, "around")
    )
    exploded = annotated.withColumn(
        "bits",
        expr(f"explode_outer(nvl2(crowd, get(array({extensions_sql}), mask), NULL))"),
    )
    positions = range(family.margin + family.window)
    tokens_sql = ", ".join(
        f"if(getbit(bits, {position}) = 0, NULL, around[{position}])"
        for position in positions
    )
    masked = exploded.filter("bits IS NULL OR bits & present = bits").withColumn(
        "around", expr(f"array({tokens_sql})")
    )
    return masked.withColumn(
        "seed", expr("nvl2(bits, xxhash64(seed, bits, around), seed)")
    ).select(*seeds.columns)


def _token_match_bitmask(family: SeedFamily, other: str = "item_tokens") -> Column:
    """Return a bitmask of the context positions where the `around` and `other` columns have the same token."""
    bits = (
        when(col("around")[position] == col(other)[position], 1 << position)
        .otherwise(0)
        .cast("long")
        for position in range(family.margin + family.window)
    )
    return reduce(add, bits)


def _max_window_matches(family: SeedFamily) -> Column:
    """Return the maximum number of matching tokens over all windows that contain the hit."""

    def count_matches(shift: int) -> Column:
        window_bits = shiftright("agreement", shift).bitwiseAND(
            (1 << family.window) - 1
        )
        return when(
            col("span") <= shift + family.window - family.margin, bit_count(window_bits)
        )

    return array_max(array(*map(count_matches, range(family.margin + 1))))
