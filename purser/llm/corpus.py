"""Shared helpers for handling document ids, text and words consistently across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Inclusive code point ranges of scripts written without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer;
# kana; Han; Han compatibility forms; half-width kana; and the supplementary Han planes.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)


def text_or_empty(column: str = "text") -> Column:
    """Return the raw text, replacing null with an empty string."""
    return coalesce(col(column), lit(""))


def unicode_text(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 converted to replacement characters, so it is safe to decode."""
    return make_valid_utf8(text_or_empty(column))


def word_count(column: str = "text") -> Column:
    """Return the number of words in the text, or 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which is never used for training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that use the id as a unique key in their output.

    Rows with a null id are dropped. Among rows with the same id, the greatest is kept, comparing the other columns
    in schema order. The ids are checked for duplicates first, so full rows are not shuffled if they are already unique.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if (
        non_null_df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return non_null_df
    return (
        non_null_df.groupBy(id_column)
        .agg(F.max(struct("*")).alias("greatest"))
        .select("greatest.*")
    )
