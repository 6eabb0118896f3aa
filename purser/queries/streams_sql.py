"""DuckDB reference SQL for the final output of the streaming jobs, computed over the full input."""

from purser.queries.cleaning_sql import CLEANED_COLUMNS, impute_by_group_sql
from purser.queries.inputs_sql import (
    AGE_GROUP,
    FINITE_MEASURES,
    PASSENGER_COLUMNS,
    PASSENGERS,
    normalize_sql,
)
from purser.queries.intake_sql import PARSED_LINES, LATEST_UPDATES
from purser.queries.survival_sql import LABELLED_RATE_AGGREGATES

STREAM_LOAD_FILES = f"""
    SELECT file_id, file_name, count(line_no) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND survived <> '') AS labelled
    FROM passenger_files LEFT JOIN ({PARSED_LINES}) USING (file_id) GROUP BY ALL
"""

STREAM_DEDUPLICATE_UPDATES = (
    f"SELECT DISTINCT {PASSENGER_COLUMNS} FROM passenger_updates"
)

STREAM_CLEAN_UPDATES = f"""
    SELECT update_id, {CLEANED_COLUMNS} FROM ({impute_by_group_sql(normalize_sql("passenger_updates"), PASSENGERS)})
"""

STREAM_DAILY_QUALITY = """
    SELECT make_timestamp(epoch_us(recorded_at))::DATE AS entry_day, count(*) AS n,
           count(*) FILTER (age IS NULL OR isnan(age)) AS missing_age,
           count(*) FILTER (fare IS NULL OR isnan(fare)) AS missing_fare,
           count(*) FILTER (coalesce(cabin, '') = '') AS missing_cabin,
           count(*) FILTER (coalesce(embarked, '') = '') AS missing_embarked,
           count(*) FILTER (isfinite(fare) AND fare <= 0) AS bad_fare,
           count(*) FILTER (isfinite(age) AND (age <= 0 OR age > 100)) AS bad_age,
           count(*) FILTER (sibsp < 0) AS bad_sibsp, count(*) FILTER (parch < 0) AS bad_parch
    FROM (SELECT DISTINCT * FROM passenger_updates) GROUP BY ALL
"""

STREAM_SURVIVAL_RATES = f"""
    SELECT pclass, {AGE_GROUP} AS age_group, {LABELLED_RATE_AGGREGATES}
    FROM (SELECT * REPLACE ({FINITE_MEASURES}) FROM ({LATEST_UPDATES})) GROUP BY ALL
"""

STREAM_LABEL_HOLDOUT = f"""
    SELECT DISTINCT {PASSENGER_COLUMNS} FROM holdout_passengers JOIN holdout_labels USING (passenger_id)
    WHERE survived IS NOT NULL
"""
