"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "blob",
        "bucket",
        "count",
        "digest",
        "document",
        "greatest",
        "hash",
        "key",
        "label",
        "lot",
        "name",
        "path",
    ),
    *(
        "payload",
        "place",
        "position",
        "score",
        "seed",
        "size",
        "slot",
        "tokens",
        "value",
        "_probable",
        "_salt",
    ),
)


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a DataFrame from tuples or from texts indexed from 0, with extra columns to expose name collisions."""
    indexed_rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, schema, indexed_rows).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("in the way"))
    )


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words. Duplicates are very unlikely."""
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(rng, count, alphabet))


def substituted(rng: random.Random, text: str, positions) -> str:
    """Replace the words at `positions` with random words."""
    return " ".join(
        random_text(rng, 1) if position in positions else word
        for position, word in enumerate(text.split())
    )
