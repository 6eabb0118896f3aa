"""Collocation mining: find phrases whose words co-occur often relative to the frequency of their parts.

A phrase's score is the minimum Dice coefficient over all of its split points, so it ranks high only if every split is
strongly associated. Counts and sub-phrase lookups come from the transducers in `purser.llm.phrase_counts`; everything
else uses DataFrame operations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from purser.llm.phrase_counts import count_phrases
from purser.operators.joins import lookup_join
from purser.operators.skew import get_shuffle_partitions
from purser.workspace import stage

# Scores are Dice coefficients scaled by this factor and rounded down.
SCORE_UNIT = 1_000_000

# Fan-in of the per-language top-k tree reduction: each task merges the results of this many upstream tasks.
FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per language in `docs` (text, lang) as lang, rank, phrase, a, l, r, n and score.

    Candidates have 2 to `max_words` words and a count `a` of at least `min_count`. `l` and `r` are the counts of the
    left and right parts at the lowest-scoring split (the first one on a tie), and `n` is the language's total word
    count. A candidate is dropped if a longer candidate containing it has at least `nested_percent` percent of its
    count. Score ties are broken by `a`, then by the phrase's byte order.

    Null, empty, very long and duplicate texts, null languages and extra columns are handled as in `count_phrases`.
    A language with no candidates produces no rows.
    """
    counts = count_phrases(docs, max_words, min_count)
    phrases = stage(counts.phrases())
    stack_args = "true, slice(words, 1, cut), false, slice(words, cut + 1, length)"
    parts = (
        phrases.filter("size(words) > 1")
        .selectExpr(
            "lang",
            "array_join(words, ' ') AS phrase",
            "count AS a",
            "words",
            "size(words) AS length",
        )
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "length",
            "cut",
            f"stack(2, {stack_args}) AS (is_first, words)",
        )
    )
    # Checking one-word extensions is enough: any longer containing phrase implies one that is at least as frequent.
    nested = parts.filter("size(words) = length - 1 AND length > 2")
    parent_counts = nested.groupBy(
        "lang", expr("array_join(words, ' ') AS phrase")
    ).agg(F.max("a").alias("longer"))
    scored = _score_weakest_splits(counts.look_up(parts)).join(
        parent_counts, ["lang", "phrase"], "left"
    )
    ranked = _top_k_per_language(
        scored.filter(f"longer IS NULL OR 100BD * longer < {nested_percent}BD * a"), top
    )
    totals = phrases.filter("size(words) = 0").selectExpr("lang", "count AS n")
    return lookup_join(ranked, totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _score_weakest_splits(parts: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split. Decimal arithmetic stays exact if the product exceeds 64 bits."""
    part_counts = expr("max(if(is_first, count, NULL)) AS l"), expr(
        "max(if(is_first, NULL, count)) AS r"
    )
    splits = (
        parts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*part_counts)
    )
    min_split = expr(
        f"min(struct({2 * SCORE_UNIT}BD * a div (l + r) AS score, cut, l, r)) AS weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    num_buckets = get_shuffle_partitions(scored.sparkSession)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(col("rank") <= top)
        if num_buckets == 1:
            return scored
        num_buckets = -(-num_buckets // FAN_IN)
