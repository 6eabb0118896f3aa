"""DuckDB reference SQL for the row queries."""

from purser.queries.inputs_sql import PASSENGERS

PREVIEW_PASSENGERS = """
    SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS row_no, * FROM passenger_records QUALIFY row_no <= 6
"""

DEDUPLICATE_PASSENGERS = (
    "SELECT *, count(*) AS copies FROM passenger_records GROUP BY ALL"
)

SORT_PASSENGERS_BY_FARE = f"""
    SELECT row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS row_no,
           passenger_id, pclass, full_name, fare
    FROM ({PASSENGERS})
"""

DROP_INCOMPLETE_ROWS = """
    SELECT * FROM (SELECT passenger_id, survived, pclass, age, sibsp, parch, fare FROM passenger_records)
    WHERE NOT isnan(COLUMNS(*))
"""

FILTER_FARE_INLIERS = f"""
    WITH filled AS (
        SELECT passenger_id, survived, pclass, coalesce(fare, median(fare) OVER ()) AS fare FROM ({PASSENGERS})),
    quartiles AS (
        SELECT *, quantile_cont(fare, 0.25) OVER () AS q1, quantile_cont(fare, 0.75) OVER () AS q3 FROM filled)
    SELECT passenger_id, survived, pclass, fare FROM quartiles
    WHERE fare > q1 - 1.5 * (q3 - q1) AND fare < q3 + 1.5 * (q3 - q1)
"""
