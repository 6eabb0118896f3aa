"""DuckDB reference SQL for the ingestion queries."""

from purser.queries.inputs_sql import PASSENGER_COLUMNS

RAW_LINES = r"""
    WITH split AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines
                   FROM passenger_files WHERE csv_text <> ''),
    numbered AS (SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text FROM split),
    parsed AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN
            [CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
             FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] END AS fields
        FROM numbered)
    SELECT line.*, coalesce(head.fields, []) AS header
    FROM parsed line JOIN parsed head ON head.file_id = line.file_id AND head.line_no = 1
    WHERE line.line_no = 1 OR line.line_text <> ''
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(header, '{header}')], 'NA')"


def _is_unparseable_sql(column: str, sql_type: str) -> str:
    pattern = DECIMAL_PATTERN if sql_type == "DOUBLE" else INTEGER_PATTERN
    return f"({column} <> '' AND NOT (regexp_full_match({column}, '{pattern}') AND try_cast({column} AS {sql_type}) NOTNULL))"


PARSED_LINES = f"""
    SELECT *, CASE WHEN fields IS NULL THEN 'quoting'
                   WHEN len(fields) <> len(header) THEN 'field_count'
                   WHEN {_is_unparseable_sql("passenger_id", "BIGINT")} OR {_is_unparseable_sql("survived", "INT")}
                     OR {_is_unparseable_sql("pclass", "INT")} OR {_is_unparseable_sql("sibsp", "INT")} OR {_is_unparseable_sql("parch", "INT")}
                     OR {_is_unparseable_sql("age", "DOUBLE")} OR {_is_unparseable_sql("fare", "DOUBLE")} THEN 'number'
                   WHEN coalesce(passenger_id, '') = '' THEN 'missing_id' END AS reason
    FROM (SELECT *, {_field_sql("PassengerId")} AS passenger_id, {_field_sql("Survived")} AS survived,
                 {_field_sql("Pclass")} AS pclass, {_field_sql("Name")} AS full_name, {_field_sql("Sex")} AS sex,
                 {_field_sql("Age")} AS age, {_field_sql("SibSp")} AS sibsp, {_field_sql("Parch")} AS parch,
                 {_field_sql("Ticket")} AS ticket, {_field_sql("Fare")} AS fare, {_field_sql("Cabin")} AS cabin,
                 {_field_sql("Embarked")} AS embarked
          FROM ({RAW_LINES}) WHERE line_no > 1)
"""

LOAD_PASSENGER_FILES = f"""
    SELECT file_id, line_no, try_cast(passenger_id AS BIGINT) AS passenger_id, try_cast(survived AS INT) AS survived,
           try_cast(pclass AS INT) AS pclass, full_name, sex, try_cast(age AS DOUBLE) AS age,
           try_cast(sibsp AS INT) AS sibsp, try_cast(parch AS INT) AS parch, ticket,
           try_cast(fare AS DOUBLE) AS fare, cabin, embarked
    FROM ({PARSED_LINES}) WHERE reason IS NULL
"""

REJECTED_CSV_LINES = f"SELECT file_id, line_no, reason, line_text FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"

INFER_FILE_SCHEMAS = f"""
    WITH cells AS (
        SELECT file_id, line_no, generate_subscripts(header, 1)::INT AS ordinal, unnest(header) AS column_name,
               unnest(fields) AS field
        FROM ({RAW_LINES}) WHERE len(fields) = len(header))
    SELECT file_id, ordinal, column_name,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '{INTEGER_PATTERN}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'text' END AS inferred_type,
           count(value) AS value_count
    FROM (SELECT *, CASE WHEN line_no > 1 AND field NOT IN ('', 'NA') THEN field END AS value FROM cells)
    GROUP BY file_id, ordinal, column_name
"""


def _data_lines_sql(table: str) -> str:
    return f"""
        SELECT * FROM ({RAW_LINES.replace("passenger_files", table)})
        QUALIFY line_no > 1 AND len(fields) = len(header) AND min(line_text) OVER (PARTITION BY file_id) <> ''
    """


# The k-th duplicate of a column name gets the k-th numeric suffix that does not collide with a name in the header.
LOAD_CSV_WITH_INFERRED_TYPES = f"""
    WITH lines AS MATERIALIZED ({_data_lines_sql("undeclared_files")}),
    heads AS (SELECT *, generate_subscripts(header, 1) AS ordinal, unnest(header) AS name
              FROM (SELECT DISTINCT file_id, header FROM lines)),
    names AS (
        SELECT file_id, ordinal, row_number() OVER (PARTITION BY file_id, name ORDER BY ordinal) AS turn,
               [name] || [name || '.' || k FOR k IN range(1, len(header) + 1)
                          IF NOT list_contains(header, name || '.' || k)] AS choices
        FROM heads),
    cells AS (SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS field
              FROM lines),
    types AS (
        SELECT file_id, ordinal,
               CASE WHEN bool_and(regexp_full_match(field, '{INTEGER_PATTERN}') AND try_cast(field AS BIGINT) NOTNULL)
                    THEN 'integer'
                    WHEN bool_and(regexp_full_match(field, '{DECIMAL_PATTERN}')) THEN 'double' ELSE 'text' END AS kind
        FROM cells WHERE field NOT IN ('', 'NA') GROUP BY file_id, ordinal)
    SELECT file_id, line_no, ordinal, choices[turn] AS column_name, coalesce(kind, 'empty') AS inferred_type,
           if(kind = 'integer', try_cast(field AS BIGINT), NULL) AS integer_value,
           if(kind = 'double', try_cast(field AS DOUBLE), NULL) AS double_value,
           if(kind = 'text', nullif(field, 'NA'), NULL) AS text_value
    FROM cells JOIN names USING (file_id, ordinal) LEFT JOIN types USING (file_id, ordinal)
"""


def _parse_decimal_sql(header: str) -> str:
    cast_sql = f"try_cast({_field_sql(header)} AS DOUBLE)"
    return f"if(regexp_full_match({_field_sql(header)}, '{DECIMAL_PATTERN}') AND isfinite({cast_sql}), {cast_sql}, NULL)"


def _cast_failed_sql(column: str, header: str) -> str:
    return f"({column} IS NULL AND coalesce({_field_sql(header)}, '') <> '')::INT"


def _category_code_sql(column: str) -> str:
    return f"{column}, if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST))::INT AS {column}_code"


CONVERT_COLUMN_TYPES = f"""
    SELECT file_id, line_no, survived, age, fare,
           {_cast_failed_sql("survived", "Survived")} + {_cast_failed_sql("age", "Age")} + {_cast_failed_sql("fare", "Fare")} AS failed,
           {_category_code_sql("pclass")}, {_category_code_sql("sex")}, {_category_code_sql("embarked")}
    FROM (SELECT *, try_cast(trunc({_parse_decimal_sql("Survived")}) AS INT) AS survived, {_parse_decimal_sql("Age")} AS age,
                 {_parse_decimal_sql("Fare")} AS fare, {_field_sql("Pclass")} AS pclass, lower({_field_sql("Sex")}) AS sex,
                 upper({_field_sql("Embarked")}) AS embarked
          FROM ({_data_lines_sql("passenger_files")}))
"""

LABELS_PER_ID = """
    SELECT passenger_id, count(*) AS label_rows, count(DISTINCT survived) AS outcomes, min(survived) AS outcome
    FROM holdout_labels GROUP BY passenger_id
"""

LABEL_COVERAGE_AUDIT = f"""
    WITH known AS ({LABELS_PER_ID}),
    ids AS (SELECT DISTINCT passenger_id, coalesce(outcomes, 0) AS outcomes
            FROM holdout_passengers LEFT JOIN known USING (passenger_id))
    SELECT 'labelled' AS finding, count(*) AS id_count FROM ids WHERE outcomes = 1
    UNION ALL SELECT 'conflicting', count(*) FROM ids WHERE outcomes > 1
    UNION ALL SELECT 'unlabelled', count(*) FROM ids WHERE outcomes = 0
    UNION ALL SELECT 'also_in_training', count(*) FROM ids SEMI JOIN train_passengers USING (passenger_id)
    UNION ALL SELECT 'label_without_passenger', count(*) FROM known ANTI JOIN ids USING (passenger_id)
    UNION ALL SELECT 'label_repeated', count(*) FROM known WHERE label_rows > 1
"""

CSV_ROUND_TRIP_COLUMNS = """
    passenger_id, survived, pclass, nullif(full_name, 'NA') AS full_name, nullif(sex, 'NA') AS sex,
    if(isnan(age), NULL, age) AS age, sibsp, parch, nullif(ticket, 'NA') AS ticket,
    if(isnan(fare), NULL, fare) AS fare, nullif(cabin, 'NA') AS cabin, nullif(embarked, 'NA') AS embarked
"""

ASSEMBLE_PASSENGERS = f"""
    SELECT {CSV_ROUND_TRIP_COLUMNS} FROM (
        SELECT * FROM train_passengers
        UNION ALL BY NAME
        SELECT holdout_passengers.*, CASE WHEN outcomes = 1 THEN outcome END AS survived
        FROM holdout_passengers LEFT JOIN ({LABELS_PER_ID}) USING (passenger_id))
"""

EXPORT_PASSENGERS_CSV = f"SELECT {CSV_ROUND_TRIP_COLUMNS} FROM passenger_records"

LATEST_UPDATES = """
    SELECT * FROM passenger_updates
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC, update_id DESC) = 1
"""

MERGE_PASSENGER_UPDATES = f"""
    SELECT {PASSENGER_COLUMNS}, update_id FROM ({LATEST_UPDATES})
    UNION ALL
    SELECT DISTINCT {PASSENGER_COLUMNS}, NULL FROM passenger_records ANTI JOIN passenger_updates USING (passenger_id)
"""

LOAD_MULTILINE_CSV = f"""
    SELECT row_number() OVER in_file AS record_no, (2 + sum(n_lines) OVER in_file - n_lines)::BIGINT AS line_no,
           {CSV_ROUND_TRIP_COLUMNS}
    FROM (SELECT *, len(string_split(concat(full_name, sex, ticket, cabin, embarked), chr(10))) AS n_lines
          FROM passenger_records)
    WINDOW in_file AS (ORDER BY passenger_id ROWS UNBOUNDED PRECEDING)
"""

_TRACKED_COLUMNS = PASSENGER_COLUMNS.split(", ")[1:]

_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER in_time, ['{name}'], [])"
    for name in _TRACKED_COLUMNS
)

PASSENGER_VERSION_HISTORY = f"""
    WITH versions AS (
        SELECT update_id, recorded_at::TIMESTAMP AS valid_from, {PASSENGER_COLUMNS} FROM passenger_updates
        QUALIFY row_number() OVER (PARTITION BY passenger_id, recorded_at ORDER BY update_id DESC) = 1
        UNION ALL
        SELECT DISTINCT NULL, NULL, {PASSENGER_COLUMNS} FROM passenger_records),
    compared AS (
        SELECT *, row_number() OVER in_time = 1 AS is_first, flatten([{_CHANGED_COLUMNS}]) AS differing FROM versions
        WINDOW in_time AS (PARTITION BY passenger_id ORDER BY valid_from NULLS FIRST))
    SELECT passenger_id, (row_number() OVER in_time)::INT AS version_no, update_id, valid_from,
           lead(valid_from) OVER in_time AS valid_to, if(is_first, [], differing) AS changed_columns,
           {", ".join(_TRACKED_COLUMNS)}
    FROM compared WHERE is_first OR len(differing) > 0
    WINDOW in_time AS (PARTITION BY passenger_id ORDER BY valid_from NULLS FIRST)
"""

DAILY_PASSENGER_REVISIONS = f"""
    WITH history AS MATERIALIZED ({PASSENGER_VERSION_HISTORY}),
    days AS (
        SELECT passenger_id, valid_from::DATE::TIMESTAMP AS day_start, count(*) AS changes,
               min(version_no) - 1 AS opening, max(version_no) AS closing
        FROM history WHERE valid_from IS NOT NULL GROUP BY ALL)
    SELECT days.passenger_id, day_start, changes,
           a.version_no AS after_version_no, a.survived AS after_survived, a.pclass AS after_pclass,
           b.version_no AS before_version_no, b.survived AS before_survived, b.pclass AS before_pclass
    FROM days
    JOIN history a ON a.passenger_id = days.passenger_id AND a.version_no = closing
    LEFT JOIN history b ON b.passenger_id = days.passenger_id AND b.version_no = opening
"""
