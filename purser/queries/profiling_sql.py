"""DuckDB reference SQL for the exact profiling queries."""

from purser.queries.inputs_sql import (
    FINITE_RECORDS,
    COLUMN_KIND,
    PASSENGER_COLUMNS,
    PASSENGERS,
    RAW_TITLE,
    TITLE,
    aggregate_per_column_sql,
    unpivot_sql,
)


def _summary_stats_sql(value_sql: str) -> str:
    return f"""
        min({value_sql}) AS min_value, quantile_cont({value_sql}, 0.25) AS q1, median({value_sql}) AS median,
        avg({value_sql}) AS mean, quantile_cont({value_sql}, 0.75) AS q3, max({value_sql}) AS max_value
    """


PROFILE_PASSENGERS = aggregate_per_column_sql(
    FINITE_RECORDS,
    PASSENGER_COLUMNS,
    f"""{COLUMN_KIND} AS kind, count(*) AS row_count, count(*) - count(value) AS null_count,
        {_summary_stats_sql("CASE WHEN typeof(value) <> 'VARCHAR' THEN try_cast(value AS DOUBLE) END")}""",
)

LINEITEM_NUMERIC_COLUMNS = "l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax"

SUMMARIZE_LINEITEM = f"""
    SELECT column_name, count(*) AS n, (SELECT count(*) FROM lineitem) - count(*) AS null_count,
           {_summary_stats_sql("value")}, stddev_samp(value) AS sd
    FROM ({unpivot_sql("FROM lineitem", LINEITEM_NUMERIC_COLUMNS)}) WHERE isfinite(value) GROUP BY column_name
"""

IS_NULL_OR_NAN = (
    "value IS NULL OR (typeof(value) = 'DOUBLE' AND value::TEXT LIKE '%nan')"
)

MISSING_PER_COLUMN = aggregate_per_column_sql(
    "SELECT *, count(*) AS copies FROM passenger_records GROUP BY ALL",
    PASSENGER_COLUMNS,
    f"""coalesce(sum(copies) FILTER ({IS_NULL_OR_NAN}), 0)::BIGINT AS null_count,
        coalesce(sum(copies) FILTER (value::TEXT = ''), 0)::BIGINT AS blank_count,
        count(*) FILTER ({IS_NULL_OR_NAN} OR value::TEXT = '') AS missing_distinct""",
)

MISSING_VALUE_REPORT = f"""
    SELECT column_name, null_count, blank_count, null_count + blank_count AS missing, missing_distinct,
           (row_number() OVER (ORDER BY missing DESC, ordinal))::INT AS row_no
    FROM ({MISSING_PER_COLUMN})
"""

RULE_VIOLATION_COUNTS = f"""
    WITH p AS ({PASSENGERS})
    SELECT 'fare' AS column_name, '<=0' AS rule, count(*) AS violations FROM p WHERE fare <= 0
    UNION ALL SELECT 'age', '<=0 or >100', count(*) FROM p WHERE age <= 0 OR age > 100
    UNION ALL SELECT 'sibsp', '<0', count(*) FROM p WHERE sibsp < 0
    UNION ALL SELECT 'parch', '<0', count(*) FROM p WHERE parch < 0
"""

CENTRAL_TENDENCY = f"""
    SELECT column_name, n, mean, median, mode, coalesce(mode_count, 0) AS mode_count
    FROM ({aggregate_per_column_sql(PASSENGERS, "age, fare", "count(value) AS n, avg(value) AS mean, median(value) AS median")})
    LEFT JOIN (
        SELECT column_name, value AS mode, count(*) AS mode_count
        FROM ({unpivot_sql(PASSENGERS, "age, fare")}) WHERE value IS NOT NULL GROUP BY column_name, value
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY mode_count DESC, value) = 1
    ) USING (column_name)
"""

DISTINCT_COUNT_EXPR = "count(DISTINCT value) + (count(*) > count(value))::INT"

DISTINCT_COUNTS = f"""
    SELECT column_name, distinct_count
    FROM ({aggregate_per_column_sql("FROM passenger_records", PASSENGER_COLUMNS, f"{DISTINCT_COUNT_EXPR} AS distinct_count")})
"""


def category_levels_sql(source_sql: str, columns: str) -> str:
    """Build SQL for the levels of `columns` with their codes and counts. Only `pclass` is sorted numerically."""
    return f"""
        SELECT column_name, value AS level, CASE WHEN value IS NOT NULL THEN row_number() OVER rising END AS code,
               count(*) AS n
        FROM ({unpivot_sql(source_sql, columns, "TEXT")}) GROUP BY column_name, value
        WINDOW rising AS (PARTITION BY column_name ORDER BY CASE WHEN column_name = 'pclass' THEN value::INT END, value)
    """


CATEGORY_LEVELS = category_levels_sql(
    "FROM passenger_records", "pclass, sex, embarked, cabin"
)

MEASURE_QUARTILES = aggregate_per_column_sql(
    PASSENGERS,
    "age, fare, sibsp, parch",
    "count(value) AS n, quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.75) AS q3",
)

IQR_FENCE_REPORT = f"""
    WITH fences AS (
        SELECT column_name, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
        FROM ({MEASURE_QUARTILES}))
    SELECT fences.*, count(*) FILTER (value < lower_fence) AS n_below, count(*) FILTER (value > upper_fence) AS n_above
    FROM fences LEFT JOIN ({unpivot_sql(PASSENGERS, "age, fare, sibsp, parch")}) USING (column_name) GROUP BY ALL
"""

TITLE_MAPPING_COUNTS = f"""
    SELECT {RAW_TITLE} AS raw_title, {TITLE} AS title, count(*) AS n FROM ({PASSENGERS}) GROUP BY ALL
"""

TITLE_BY_SUBSTITUTION = rf"""
    SELECT passenger_id, regexp_replace(full_name, '(?s).*, (.*?)\..*', '\1') AS substituted, {RAW_TITLE} AS extracted,
           substituted IS NOT DISTINCT FROM extracted AS agrees
    FROM ({PASSENGERS})
"""
