"""DuckDB reference SQL for the cleaning queries."""

from purser.queries.inputs_sql import PASSENGERS
from purser.queries.profiling_sql import category_levels_sql

CLEANED_COLUMNS = (
    "passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked"
)


def impute_by_group_sql(source: str, basis: str) -> str:
    """Build SQL to impute normalized rows from group statistics of `basis`, keeping the originals as `recorded_*`."""
    return f"""
        WITH basis AS MATERIALIZED ({basis}),
        port AS (SELECT embarked FROM basis WHERE embarked IN ('C', 'Q', 'S')
                 GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1),
        fares AS (SELECT pclass, median(fare) AS class_fare FROM basis WHERE fare > 0 GROUP BY pclass),
        ages AS (SELECT pclass, sex, median(age) AS group_age FROM basis WHERE age > 0 AND age <= 100 GROUP BY ALL)
        SELECT r.* REPLACE (
                   CASE WHEN r.embarked IN ('C', 'Q', 'S') THEN r.embarked ELSE (FROM port) END AS embarked,
                   CASE WHEN r.fare <> 0 THEN r.fare ELSE class_fare END AS fare,
                   CASE WHEN r.pclass IS NULL OR r.sex IS NULL OR (r.age > 0 AND r.age <= 100) THEN r.age
                        ELSE group_age END AS age),
               r.age AS recorded_age, r.fare AS recorded_fare
        FROM ({source}) r
        LEFT JOIN fares ON fares.pclass = r.pclass
        LEFT JOIN ages ON ages.pclass = r.pclass AND ages.sex = r.sex
    """


GROUP_IMPUTED = impute_by_group_sql(PASSENGERS, PASSENGERS)

SIMPLE_IMPUTED = f"""
    WITH p AS MATERIALIZED (
        SELECT * REPLACE (CASE WHEN embarked NOT IN ('', 'NA') THEN embarked ELSE 'S' END AS embarked)
        FROM ({PASSENGERS})),
    port AS (SELECT embarked FROM p WHERE embarked IN ('C', 'Q', 'S')
             GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
    SELECT * REPLACE (
               CASE WHEN embarked IN ('C', 'Q', 'S') THEN embarked ELSE (FROM port) END AS embarked,
               coalesce(age, 29.5) AS age, coalesce(fare, (SELECT median(fare) FROM p)) AS fare),
           p.age AS recorded_age, p.fare AS recorded_fare
    FROM p
"""

CLEAN_GROUPED = f"SELECT {CLEANED_COLUMNS} FROM ({GROUP_IMPUTED})"

CLEAN_SIMPLE = f"SELECT {CLEANED_COLUMNS} FROM ({SIMPLE_IMPUTED})"

CLEANED_CATEGORY_LEVELS = category_levels_sql(GROUP_IMPUTED, "pclass, sex, embarked")

GROUPED_FILL_VALUES = f"""
    WITH p AS ({PASSENGERS})
    SELECT 'fare' AS column_name, pclass, NULL::TEXT AS sex, count(*) FILTER (fare > 0) AS donors,
           count(*) FILTER (fare IS NULL OR fare = 0) AS recipients, median(fare) FILTER (fare > 0) AS fill_value
    FROM p WHERE pclass IS NOT NULL GROUP BY pclass
    UNION ALL
    SELECT 'age', pclass, sex, count(*) FILTER (age > 0 AND age <= 100),
           count(*) FILTER (age IS NULL OR age <= 0 OR age > 100), median(age) FILTER (age > 0 AND age <= 100)
    FROM p WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex
"""

UNIMPUTED = f"SELECT *, age AS recorded_age, fare AS recorded_fare FROM ({PASSENGERS})"

IMPUTATION_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{strategy}' AS strategy, '{name}' AS column_name, count({name}) AS n,
           count(*) FILTER ({name} IS DISTINCT FROM recorded_{name}) AS changed,
           avg({name}) AS mean, median({name}) AS median, stddev_samp({name}) AS sd
    FROM ({source})
    """
    for strategy, source in {
        "none": UNIMPUTED,
        "simple": SIMPLE_IMPUTED,
        "grouped": GROUP_IMPUTED,
    }.items()
    for name in ("age", "fare")
)

IMPUTE_FARE_BY_TICKET = f"""
    SELECT passenger_id, ticket, ticket_median, CASE WHEN unknown THEN ticket_median ELSE fare END AS fare,
           unknown AND ticket_median IS NOT NULL AS was_filled
    FROM (SELECT *, fare IS NULL OR fare = 0 AS unknown,
                 median(fare) FILTER (fare > 0 AND ticket <> '') OVER (PARTITION BY ticket) AS ticket_median
          FROM ({PASSENGERS}))
"""

IMPUTE_AGE_FROM_NEAREST_DONOR = f"""
    WITH p AS MATERIALIZED (
        SELECT passenger_id, pclass, sex, fare, if(recorded_age > 0 AND recorded_age <= 100, recorded_age, NULL) AS age
        FROM ({GROUP_IMPUTED})),
    fares AS (SELECT DISTINCT pclass, sex, fare FROM p WHERE age IS NOT NULL AND fare IS NOT NULL),
    seekers AS (
        SELECT s.*, if(high.fare IS NULL OR s.fare - low.fare <= high.fare - s.fare, low.fare, high.fare) AS chosen
        FROM (FROM p WHERE age IS NULL) s
        ASOF LEFT JOIN fares low ON low.pclass = s.pclass AND low.sex = s.sex AND s.fare >= low.fare
        ASOF LEFT JOIN fares high ON high.pclass = s.pclass AND high.sex = s.sex AND s.fare < high.fare)
    SELECT *, NULL::BIGINT AS donor_id FROM p WHERE age IS NOT NULL
    UNION ALL
    SELECT s.passenger_id, s.pclass, s.sex, s.fare, d.age, d.passenger_id
    FROM seekers s LEFT JOIN p d ON d.pclass = s.pclass AND d.sex = s.sex AND d.fare = chosen AND d.age IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.passenger_id ORDER BY abs(d.passenger_id::HUGEINT - s.passenger_id), d.passenger_id) = 1
"""
