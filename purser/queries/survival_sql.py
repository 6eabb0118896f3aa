"""DuckDB reference SQL for the survival queries."""

from purser.queries.cleaning_sql import GROUP_IMPUTED, SIMPLE_IMPUTED
from purser.queries.inputs_sql import (
    AGE_GROUP,
    FINITE_RECORDS,
    PASSENGERS,
    TITLE,
    unpivot_sql,
)

RATE_LABEL_SQL = "round_even(100 * sum(survived) / count(survived), 0)::BIGINT || '%'"

LABELLED_RATE_AGGREGATES = (
    "count(*) AS n, count(survived) AS labelled, avg(survived) AS survival_rate"
)

STRICT_RATE_AGGREGATES = f"""
    count(*) AS n, count(*) FILTER (survived = 1) AS survivors,
    CASE WHEN count(survived) = count(*) THEN avg(survived) END AS survival_rate,
    CASE WHEN count(survived) = count(*) THEN {RATE_LABEL_SQL} END AS rate_label
"""

SURVIVAL_BY_AGE_CLASS = f"SELECT {AGE_GROUP} AS age_group, pclass, {STRICT_RATE_AGGREGATES} FROM ({GROUP_IMPUTED}) GROUP BY ALL"

SIMPLE_SURVIVAL_BY_AGE_CLASS = f"""
    SELECT {AGE_GROUP} AS age_group, pclass, {STRICT_RATE_AGGREGATES} FROM ({SIMPLE_IMPUTED}) GROUP BY ALL
"""

SURVIVAL_BY_SEX_AGE_CLASS = f"""
    SELECT sex, {AGE_GROUP} AS age_group, pclass, {STRICT_RATE_AGGREGATES} FROM ({SIMPLE_IMPUTED}) GROUP BY ALL
"""

SURVIVAL_BY_FILLING_STRATEGY = f"""
    SELECT strategy, sex, {AGE_GROUP} AS age_group, pclass, {LABELLED_RATE_AGGREGATES}, {RATE_LABEL_SQL} AS rate_label
    FROM (SELECT 'simple' AS strategy, * FROM ({SIMPLE_IMPUTED}) UNION ALL SELECT 'grouped', * FROM ({GROUP_IMPUTED}))
    GROUP BY ALL
"""

RAW_SURVIVAL_BY_PORT_SEX = f"""
    SELECT upper(embarked) AS embarked, lower(sex) AS sex, {LABELLED_RATE_AGGREGATES}, {RATE_LABEL_SQL} AS rate_label
    FROM passenger_records WHERE upper(embarked) IN ('C', 'Q', 'S') GROUP BY 1, 2
"""

RAW_SURVIVAL_BY_CLASS_AGE = f"""
    SELECT pclass, {AGE_GROUP} AS age_group, {LABELLED_RATE_AGGREGATES}, {RATE_LABEL_SQL} AS rate_label
    FROM ({FINITE_RECORDS}) GROUP BY ALL
"""

RAW_OUTCOME_SEX_COUNTS = (
    "SELECT survived, sex, count(*) AS n FROM passenger_records GROUP BY ALL"
)

TICKET_SURVIVAL_RATES = f"""
    SELECT ticket, {LABELLED_RATE_AGGREGATES}, count(*) / sum(count(*)) OVER () AS share
    FROM ({PASSENGERS}) WHERE ticket <> '' GROUP BY ticket
"""

CATEGORY_SHARES = f"""
    WITH shares AS (
        SELECT column_name, value AS level, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share
        FROM ({unpivot_sql(GROUP_IMPUTED, "survived, pclass, sex, embarked", "TEXT")})
        WHERE value IS NOT NULL GROUP BY column_name, value),
    shown(column_name, level, label) AS (
        VALUES ('survived', '0', 'Died'), ('survived', '1', 'Survived'), ('pclass', '1', '1st'), ('pclass', '2', '2nd'),
               ('pclass', '3', '3rd'), ('sex', 'female', 'Female'), ('sex', 'male', 'Male')
        UNION ALL SELECT 'embarked', port_code, port_name FROM ports)
    SELECT column_name, level, label, n, share FROM shares LEFT JOIN shown USING (column_name, level)
"""

UNPIVOTED_CATEGORIES = unpivot_sql(GROUP_IMPUTED, "pclass, sex, embarked", "TEXT")

OUTCOME_CROSSTABS = f"""
    WITH seen AS (SELECT column_name, value AS level, survived, count(*) AS n FROM ({UNPIVOTED_CATEGORIES})
                  WHERE value IS NOT NULL GROUP BY ALL),
    outcomes AS (SELECT list(DISTINCT survived) FROM passenger_records WHERE survived IS NOT NULL),
    grid AS (SELECT *, unnest((FROM outcomes)) AS survived FROM (SELECT DISTINCT column_name, level FROM seen))
    SELECT *, round_even(10000 * n / nullif(sum(n) OVER (PARTITION BY column_name), 0), 0) / 100 AS percentage
    FROM (SELECT grid.*, coalesce(n, 0) AS n FROM grid LEFT JOIN seen USING (column_name, level, survived))
"""

OUTCOME_PERCENT_MATRIX = f"""
    SELECT column_name, level, round_even(10000 * died / total, 0) / 100 AS died_pct,
           round_even(10000 * lived / total, 0) / 100 AS survived_pct
    FROM (SELECT column_name, value AS level, count(*) FILTER (survived = 0) AS died,
                 count(*) FILTER (survived = 1) AS lived,
                 nullif(sum(count(survived)) OVER (PARTITION BY column_name), 0) AS total
          FROM ({UNPIVOTED_CATEGORIES}) WHERE value IS NOT NULL GROUP BY column_name, value)
"""

PASSENGERS_WITH_FEATURES = f"SELECT *, (sibsp::BIGINT + parch = 0)::INT AS is_alone, {TITLE} AS title FROM ({PASSENGERS})"

OUTCOME_SHARES_WITHIN = f"""
    SELECT column_name, value AS level, survived, count(*) AS n,
           n / sum(n) OVER (PARTITION BY column_name, value) AS share
    FROM ({unpivot_sql(PASSENGERS_WITH_FEATURES, "parch, sibsp, is_alone, title", "TEXT")}) GROUP BY column_name, value, survived
"""
