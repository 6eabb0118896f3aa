"""DuckDB reference SQL for the feature queries."""

from purser.queries.cleaning_sql import (
    CLEANED_COLUMNS,
    GROUP_IMPUTED,
    SIMPLE_IMPUTED,
    impute_by_group_sql,
)
from purser.queries.inputs_sql import (
    AGE_GROUP,
    COLUMN_KIND,
    TITLE,
    normalize_sql,
    aggregate_per_column_sql,
    unpivot_sql,
)
from purser.queries.profiling_sql import DISTINCT_COUNT_EXPR

MEASURE_FEATURES = """
    survived, age, sibsp, parch, fare, fare_w, age_w, fare_log, age_scaled, family_size, is_alone, fare_per_person
"""

ENCODED_FEATURES = """
    sex_male, embarked_q, embarked_s, pclass_2, pclass_3, title_miss, title_mr, title_mrs, title_nobleman,
    title_noblewoman, title_officer, age_group_teen, age_group_youngadult, age_group_adult, age_group_senior,
    age_z, fare_z, fare_w_z, age_w_z, family_size_z, fare_per_person_z
"""

SCALED_COLUMNS = ("age", "fare", "fare_w", "age_w", "family_size", "fare_per_person")

ONE_HOT_LEVELS = {
    "sex": ("male",),
    "embarked": ("Q", "S"),
    "pclass": ("2", "3"),
    "title": ("Miss", "Mr", "Mrs", "Nobleman", "Noblewoman", "Officer"),
    "age_group": ("Teen", "YoungAdult", "Adult", "Senior"),
}


def _winsorize_sql(name: str, basis: str) -> str:
    q1, q3 = (f"quantile_cont(b.{name}, {p})" for p in (0.25, 0.75))
    lower_fence = f"(SELECT {q1} - 1.5 * ({q3} - {q1}) FROM {basis} b)"
    upper_fence = f"(SELECT {q3} + 1.5 * ({q3} - {q1}) FROM {basis} b)"
    return f"CASE WHEN {name} + {lower_fence} IS NOT NULL THEN least(greatest({name}, {lower_fence}), {upper_fence}) END"


def _z_score_sql(name: str, basis: str) -> str:
    stddev = f"(SELECT stddev_samp(b.{name}) FROM {basis} b HAVING min(b.{name}) < max(b.{name}))"
    return f"({name} - (SELECT avg(b.{name}) FROM {basis} b)) / {stddev}"


def _features_sql(source: str, extra_columns: str = "", basis: str = "filled") -> str:
    return f"""
        WITH filled AS MATERIALIZED (SELECT *, sibsp::BIGINT + parch + 1 AS party FROM ({source}))
        SELECT {CLEANED_COLUMNS}, {_winsorize_sql("fare", basis)} AS fare_w, {_winsorize_sql("age", basis)} AS age_w,
               CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare_log, {_z_score_sql("age", basis)} AS age_scaled,
               try_cast(party AS INT) AS family_size, (party = 1)::INT AS is_alone,
               recorded_fare / CASE WHEN party < 1 THEN 1 ELSE party END AS fare_per_person, {extra_columns}
               {TITLE} AS title, {AGE_GROUP} AS age_group
        FROM filled
    """


def _encode_sql(source: str) -> str:
    indicators = (
        f"({name}::TEXT = '{level}')::INT AS {name}_{level.lower()}"
        for name, levels in ONE_HOT_LEVELS.items()
        for level in levels
    )
    z_scores = (
        f"{_z_score_sql(name, 'features')} AS {name}_z" for name in SCALED_COLUMNS
    )
    return f"""
        WITH features AS MATERIALIZED ({source})
        SELECT * EXCLUDE ({", ".join(ONE_HOT_LEVELS)}), {", ".join([*indicators, *z_scores])} FROM features
    """


FEATURES_GROUPED = _features_sql(GROUP_IMPUTED)

FEATURES_SIMPLE = _features_sql(
    SIMPLE_IMPUTED, "(coalesce(cabin, '') <> '')::INT AS cabin_available,"
)

PREPARE_GROUPED = _encode_sql(FEATURES_GROUPED)

PREPARE_SIMPLE = _encode_sql(FEATURES_SIMPLE)

ONE_HOT_DISCOVERED = f"""
    WITH cells AS MATERIALIZED ({unpivot_sql(FEATURES_GROUPED, "sex, embarked, pclass, title, age_group", "TEXT")}),
    levels AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY CASE column_name
                      WHEN 'pclass' THEN value::INT
                      WHEN 'age_group' THEN list_position(['Child', 'Teen', 'YoungAdult', 'Adult', 'Senior'], value)
                  END, value) AS place
        FROM (SELECT DISTINCT column_name, ordinal, value FROM cells)),
    indicators AS (
        SELECT *, (row_number() OVER (ORDER BY ordinal, place))::INT AS indicator_no
        FROM levels WHERE place > 1 OR value IS NULL)
    SELECT passenger_id, i.column_name AS source_column,
           i.column_name || '_' || coalesce(i.value, 'NA') AS indicator, indicator_no
    FROM cells c JOIN indicators i ON c.column_name = i.column_name AND c.value IS NOT DISTINCT FROM i.value
"""

TRAINING = normalize_sql("train_passengers")

PREPARE_HOLDOUT_FROM_TRAINING = f"""
    WITH training AS MATERIALIZED ({impute_by_group_sql(TRAINING, TRAINING)})
    SELECT passenger_id, age, fare, {_winsorize_sql("age", "training")} AS age_w, {_winsorize_sql("fare", "training")} AS fare_w,
           {_z_score_sql("age", "training")} AS age_z, {_z_score_sql("fare", "training")} AS fare_z
    FROM ({impute_by_group_sql(normalize_sql("holdout_passengers"), TRAINING)})
"""

_IMPUTED_HOLDOUT = f"SELECT *, NULL AS survived FROM ({impute_by_group_sql(normalize_sql('holdout_passengers'), TRAINING)})"
_HOLDOUT_Z_SCORES = ", ".join(
    f"{_z_score_sql(name, 'training')} AS {name}_z" for name in SCALED_COLUMNS
)
_VECTOR_MEASURES = "age_z fare_z fare_w_z age_w_z family_size_z fare_per_person_z fare_log sibsp parch is_alone"
_VECTOR_CATEGORIES = ", ".join(ONE_HOT_LEVELS)

VECTORIZE_HOLDOUT_PASSENGERS = f"""
    WITH training AS MATERIALIZED ({_features_sql(impute_by_group_sql(TRAINING, TRAINING))}),
    holdout AS MATERIALIZED (SELECT *, {_HOLDOUT_Z_SCORES} FROM ({_features_sql(_IMPUTED_HOLDOUT, basis="training")})),
    levels AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY CASE column_name
                      WHEN 'pclass' THEN value::INT
                      WHEN 'age_group' THEN list_position(['Child', 'Teen', 'YoungAdult', 'Adult', 'Senior'], value)
                  END, value) AS place
        FROM (SELECT DISTINCT column_name, ordinal, value
              FROM ({unpivot_sql("FROM training", _VECTOR_CATEGORIES, "TEXT")}) WHERE value IS NOT NULL)),
    numbered AS MATERIALIZED (
        SELECT *, CASE WHEN place > 1 THEN 9 + count_if(place > 1) OVER (ORDER BY ordinal, place) END AS number
        FROM levels),
    entries AS (
        SELECT passenger_id, column_name, ordinal, CASE WHEN isfinite(value) THEN ordinal - 1 END AS number, value,
               number IS NULL AS is_missing, false AS is_unseen
        FROM ({unpivot_sql("FROM holdout", _VECTOR_MEASURES)})
        UNION ALL
        SELECT passenger_id, column_name, 10 + ordinal, number, 1, value IS NULL, value IS NOT NULL AND place IS NULL
        FROM ({unpivot_sql("FROM holdout", _VECTOR_CATEGORIES, "TEXT")})
        LEFT JOIN numbered USING (column_name, ordinal, value))
    SELECT passenger_id, (SELECT 10 + count(number) FROM numbered)::INT AS feature_count,
           coalesce(list(number::INT ORDER BY ordinal) FILTER (number IS NOT NULL), []) AS feature_indices,
           coalesce(list(value ORDER BY ordinal) FILTER (number IS NOT NULL), []) AS feature_values,
           coalesce(list(column_name ORDER BY ordinal) FILTER (is_missing), []) AS missing_columns,
           coalesce(list(column_name ORDER BY ordinal) FILTER (is_unseen), []) AS unseen_columns
    FROM entries GROUP BY passenger_id
"""

NULL_COUNTS = f"{COLUMN_KIND} AS kind, count(*) AS row_count, count(*) - count(value) AS null_count"

PROFILE_FEATURES = aggregate_per_column_sql(
    FEATURES_GROUPED,
    """survived, pclass, sex, age, sibsp, parch, fare, embarked, fare_w, age_w, fare_log, age_scaled,
       family_size, is_alone, fare_per_person, title, age_group""",
    f"{NULL_COUNTS}, {DISTINCT_COUNT_EXPR} AS distinct_count",
)

SCALED_FEATURE_CHECK = f"WITH encoded AS MATERIALIZED ({PREPARE_GROUPED}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}_z' AS scaled_column, '{name}' AS source_column, count({name}) AS n, avg({name}) AS source_mean,
           stddev_samp({name}) AS source_sd, min({name}_z) AS z_min, max({name}_z) AS z_max,
           avg({name}_z) AS z_mean, stddev_samp({name}_z) AS z_sd
    FROM encoded
    """ for name in SCALED_COLUMNS
)

PREVIEW_SCALED_FEATURES = f"""
    SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS row_no, passenger_id, age, COLUMNS('_z$')
    FROM ({PREPARE_GROUPED}) QUALIFY row_no <= 6
"""

PROFILE_ENCODED_FEATURES = aggregate_per_column_sql(
    PREPARE_GROUPED,
    f"passenger_id, {MEASURE_FEATURES}, {ENCODED_FEATURES}",
    NULL_COUNTS,
)

TRANSFORM_EVENT_VALUES = f"""
    WITH known AS (SELECT event_id, CASE WHEN isfinite(value) THEN value END AS value FROM events),
    clamped AS (SELECT *, {_winsorize_sql("value", "known")} AS value_w FROM known)
    SELECT *, CASE WHEN value > -1 THEN ln(1 + value) END AS value_log, {_z_score_sql("value", "clamped")} AS value_z,
           {_z_score_sql("value_w", "clamped")} AS value_w_z
    FROM clamped
"""

_OBSERVED_CODES = ", ".join(
    f"{name}, if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}))::INT AS {name}_code"
    for name in ("pclass", "sex", "embarked")
)

_BAND_INDICATORS = ", ".join(
    f"(age_group = '{level}')::INT AS age_group_{level.lower()}"
    for level in ONE_HOT_LEVELS["age_group"]
)

STORE_ORDERED_CATEGORIES = f"""
    SELECT passenger_id, row_number() OVER (ORDER BY age_group_code, pclass, sex, embarked, passenger_id) AS row_no,
           * EXCLUDE (passenger_id),
           {_BAND_INDICATORS}
    FROM (SELECT passenger_id, age_group,
                 list_position(['Child', 'Teen', 'YoungAdult', 'Adult', 'Senior'], age_group) AS age_group_code,
                 {_OBSERVED_CODES}
          FROM ({FEATURES_GROUPED}))
"""
