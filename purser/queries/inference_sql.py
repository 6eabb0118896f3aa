"""DuckDB reference SQL for the correlation queries. Hypothesis tests are omitted as DuckDB cannot compute p-values."""

from purser.queries.features_sql import (
    ENCODED_FEATURES,
    MEASURE_FEATURES,
    PREPARE_GROUPED,
    PREPARE_SIMPLE,
)
from purser.queries.inputs_sql import FINITE_RECORDS


def _correlations_sql(source: str, columns: str) -> str:
    column_structs = ", ".join(
        f"{{name: '{name}', place: {ordinal}, value: {name}::DOUBLE}}"
        for ordinal, name in enumerate(columns.replace(",", " ").split())
    )
    return f"""
        SELECT x.name AS column_x, y.name AS column_y, x.place > y.place AS x_is_later, count(x.value + y.value) AS n,
               CASE WHEN min(x.value) FILTER (y.value NOTNULL) < max(x.value) FILTER (y.value NOTNULL)
                     AND min(y.value) FILTER (x.value NOTNULL) < max(y.value) FILTER (x.value NOTNULL)
                    THEN corr(x.value, y.value) END AS r
        FROM (SELECT x, unnest(cells) AS y FROM (SELECT [{column_structs}] AS cells, unnest(cells) AS x FROM ({source})))
        GROUP BY 1, 2, 3 HAVING count(x.value) > 0 AND count(y.value) > 0
    """


# Subtract the minimum ID to avoid precision loss on large IDs in DuckDB. The shift does not affect correlations.
REBASED_RECORDS = f"SELECT * REPLACE (passenger_id - min(passenger_id) OVER () AS passenger_id) FROM ({FINITE_RECORDS})"

RAW_CORRELATION_MATRIX = f"""
    SELECT column_x, column_y, n, r
    FROM ({_correlations_sql(REBASED_RECORDS, "passenger_id, survived, pclass, age, sibsp, parch, fare")})
"""

FEATURE_CORRELATION_MATRIX = f"""
    SELECT column_x, column_y, n, r FROM ({_correlations_sql(PREPARE_GROUPED, f"{MEASURE_FEATURES}, {ENCODED_FEATURES}")})
"""

SIMPLE_CORRELATIONS = _correlations_sql(
    PREPARE_SIMPLE, f"{MEASURE_FEATURES}, cabin_available, {ENCODED_FEATURES}"
)

SIMPLE_FEATURE_CORRELATION_MATRIX = (
    f"SELECT column_x, column_y, n, r FROM ({SIMPLE_CORRELATIONS})"
)

CORRELATED_FEATURE_PAIRS = f"""
    SELECT column_x AS later_column, column_y AS earlier_column, n, round_even(c.r, 3) AS r
    FROM ({SIMPLE_CORRELATIONS}) c WHERE x_is_later AND abs(c.r) >= 0.8
"""
