"""DuckDB reference SQL for the chart queries that have exact results."""

from purser.queries.cleaning_sql import GROUP_IMPUTED, SIMPLE_IMPUTED
from purser.queries.features_sql import (
    FEATURES_GROUPED,
    FEATURES_SIMPLE,
    PREPARE_GROUPED,
    PREPARE_SIMPLE,
)
from purser.queries.inputs_sql import FINITE_RECORDS, unpivot_sql

AGE_HISTOGRAM = """
    WITH ages AS (SELECT age FROM passenger_records WHERE isfinite(age)),
    span AS (SELECT floor((min(age) - 2.5) / 5) AS low, ceil((max(age) - 2.5) / 5) AS high
             FROM ages HAVING count(*) > 0),
    bins AS (SELECT bin_no::INT AS bin_no, (low + bin_no) * 5 + 2.5 AS bin_low, bin_low + 5 AS bin_high
             FROM (SELECT low, unnest(range(greatest(high - low, 1)::BIGINT)) AS bin_no FROM span))
    SELECT bins.*, count(age) AS n
    FROM bins LEFT JOIN ages ON age <= bin_high AND age > CASE WHEN bin_no = 0 THEN bin_low - 1 ELSE bin_low END
    GROUP BY ALL
"""

EQUAL_WIDTH_BIN = "CASE WHEN low = high THEN 0 ELSE ceil(19 * (value - low) / (high - low) - 0.5)::INT END"

FARE_HISTOGRAM = f"""
    WITH fares AS (SELECT fare AS value, min(fare) OVER () AS low, max(fare) OVER () AS high
                   FROM passenger_records WHERE isfinite(fare)),
    bins AS (SELECT unnest(range(CASE WHEN low = high THEN 1 ELSE 20 END))::INT AS bin_no,
                    low, (high - low) / 19 AS width
             FROM (SELECT DISTINCT low, high FROM fares))
    SELECT bin_no, low + (bin_no - 0.5) * width AS bin_low, low + (bin_no + 0.5) * width AS bin_high,
           coalesce(n, 0) AS n
    FROM bins LEFT JOIN (SELECT {EQUAL_WIDTH_BIN} AS bin_no, count(*) AS n FROM fares GROUP BY 1) USING (bin_no)
"""

ROUND_EDGE_HISTOGRAMS = f"""
    WITH known AS MATERIALIZED (
        SELECT column_name, value, unnest(CASE WHEN column_name = 'age' THEN [9, 8] ELSE [9] END) AS breaks
        FROM ({unpivot_sql(GROUP_IMPUTED, "pclass, survived, age, sibsp")}) WHERE value IS NOT NULL),
    steps AS (
        SELECT column_name, breaks, min(value) AS low, max(value) AS high, nullif(high - low, 0) / breaks AS raw_step,
               pow(10, floor(log10(raw_step))) AS unit,
               unit * CASE WHEN raw_step / unit <= 1.4 THEN 1 WHEN raw_step / unit <= 2.8 THEN 2
                           WHEN raw_step / unit <= 7 THEN 5 ELSE 10 END AS step
        FROM known GROUP BY column_name, breaks),
    multiples AS (
        SELECT *, floor(round(low / step, 9))::BIGINT AS start,
               unnest(range(start, ceil(round(high / step, 9))::BIGINT)) AS k
        FROM steps),
    bins AS (
        SELECT column_name, breaks, (k - start)::INT AS bin_no,
               round(k * step, 9) AS bin_low, round((k + 1) * step, 9) AS bin_high
        FROM multiples
        UNION ALL SELECT column_name, breaks, 0, low, high FROM steps WHERE low = high)
    SELECT bins.*, count(*) FILTER (value <= bin_high AND (value > bin_low OR bin_no = 0)) AS n
    FROM bins JOIN known USING (column_name, breaks) GROUP BY ALL
"""


def _with_fences_sql(source: str, columns: str, group_keys: str) -> str:
    return f"""
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM ({unpivot_sql(source, columns)}) WHERE value IS NOT NULL WINDOW box AS (PARTITION BY {group_keys})
    """


def _box_stats_sql(source: str, columns: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS n, q1, median(value) AS median, q3,
               min(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_low,
               max(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_high,
               count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outliers
        FROM ({_with_fences_sql(source, columns, group_keys)}) GROUP BY ALL
    """


FARE_BOX_BY_CLASS = _box_stats_sql(FINITE_RECORDS, "fare", "pclass")

FARE_BOX_OUTLIERS = f"""
    SELECT passenger_id, pclass, fare, CASE WHEN fare < lower_fence THEN 'low' ELSE 'high' END AS side,
           CASE WHEN fare < lower_fence THEN lower_fence ELSE upper_fence END AS fence, count(*) AS copies
    FROM ({_with_fences_sql(FINITE_RECORDS, "fare", "pclass")}) WHERE fare NOT BETWEEN lower_fence AND upper_fence GROUP BY ALL
"""

WINSORIZED_BOX_COMPARISON = _box_stats_sql(
    FEATURES_GROUPED, "fare, age, fare_w, age_w", "column_name"
)

SIMPLE_WINSORIZED_BOX_COMPARISON = _box_stats_sql(
    FEATURES_SIMPLE, "fare, age, fare_w, age_w", "column_name"
)

OUTCOME_BOX_STATS = _box_stats_sql(SIMPLE_IMPUTED, "age, fare", "column_name, survived")

OUTCOME_BOX_OUTLIERS = f"""
    SELECT column_name, passenger_id, survived, value, if(value < lower_fence, 'low', 'high') AS side,
           if(value < lower_fence, lower_fence, upper_fence) AS fence
    FROM ({_with_fences_sql(SIMPLE_IMPUTED, "age, fare", "column_name, survived")})
    WHERE value NOT BETWEEN lower_fence AND upper_fence
"""

KEY_FEATURES = "survived, age, fare, family_size, fare_per_person, sex_male, embarked_q, embarked_s"


def _pair_bins_sql(source: str) -> str:
    return f"""
        WITH binned AS MATERIALIZED (
            SELECT passenger_id, column_name, ordinal, {EQUAL_WIDTH_BIN} AS bin
            FROM (SELECT *, min(value) OVER (PARTITION BY ordinal) AS low,
                         max(value) OVER (PARTITION BY ordinal) AS high
                  FROM ({unpivot_sql(source, KEY_FEATURES)}) WHERE value IS NOT NULL))
        SELECT x.column_name AS column_x, y.column_name AS column_y, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
        FROM binned x JOIN binned y ON x.passenger_id = y.passenger_id AND x.ordinal < y.ordinal GROUP BY ALL
    """


PAIR_PLOT_BINS = _pair_bins_sql(PREPARE_SIMPLE)

GROUPED_PAIR_PLOT_BINS = _pair_bins_sql(PREPARE_GROUPED)
