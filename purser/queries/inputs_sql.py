"""Shared fragments for the DuckDB reference SQL. All rules are reimplemented rather than imported from the library."""

PASSENGER_COLUMNS = "passenger_id, survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"

FINITE_MEASURES = "CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare"

FINITE_RECORDS = f"SELECT * REPLACE ({FINITE_MEASURES}) FROM passenger_records"

AGE_GROUP = """
    CASE WHEN age <= 12 THEN 'Child' WHEN age <= 18 THEN 'Teen' WHEN age <= 35 THEN 'YoungAdult'
         WHEN age <= 60 THEN 'Adult' WHEN age > 60 THEN 'Senior' END
"""

RAW_TITLE = r"""
    trim(nullif(regexp_extract(full_name, ',[\t-\r\x{85}\pZ]([^.]+)\.', 1), ''), E' \t\r\n')
"""

TITLE = f"""
    CASE WHEN {RAW_TITLE} IN ('Mlle', 'Ms') THEN 'Miss'
         WHEN {RAW_TITLE} = 'Mme' THEN 'Mrs'
         WHEN {RAW_TITLE} IN ('Capt', 'Col', 'Major', 'Dr', 'Rev') THEN 'Officer'
         WHEN {RAW_TITLE} IN ('Don', 'Sir', 'Jonkheer') THEN 'Nobleman'
         WHEN {RAW_TITLE} IN ('Lady', 'Dona', 'the Countess') THEN 'Noblewoman'
         ELSE {RAW_TITLE} END
"""


def normalize_sql(table: str) -> str:
    """Build SQL to deduplicate a table, set non-finite ages and fares to null, and normalize category casing."""
    return f"""
        SELECT * REPLACE ({FINITE_MEASURES}, lower(sex) AS sex, upper(embarked) AS embarked)
        FROM (SELECT DISTINCT * FROM {table})
    """


def unpivot_sql(source: str, columns: str, value_type: str = "DOUBLE") -> str:
    """Build SQL to unpivot the given columns into `column_name`, `ordinal` and `value`, keeping all source columns."""
    selects = (
        f"SELECT *, '{name}' AS column_name, {ordinal} AS ordinal, {name}::{value_type} AS value FROM wide"
        for ordinal, name in enumerate(columns.replace(",", " ").split(), start=1)
    )
    return f"WITH wide AS MATERIALIZED ({source}) " + " UNION ALL ".join(selects)


def aggregate_per_column_sql(source: str, columns: str, aggregates: str) -> str:
    """Build SQL returning one row of aggregates per column, even for empty input. Each column is aliased as `value`."""
    selects = (
        f"SELECT '{name}' AS column_name, {ordinal} AS ordinal, {aggregates} FROM (SELECT *, {name} AS value FROM wide)"
        for ordinal, name in enumerate(columns.replace(",", " ").split(), start=1)
    )
    return f"WITH wide AS MATERIALIZED ({source}) " + " UNION ALL ".join(selects)


PASSENGERS = normalize_sql("passenger_records")

COLUMN_KIND = "CASE typeof(any_value(value)) WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'double' ELSE 'integer' END"
