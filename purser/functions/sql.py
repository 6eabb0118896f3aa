"""SQL string builders for operators that apply the same expression to many columns.

Spark parses a list of SQL expressions in one call, whereas the Column API makes several calls per operator.
"""

from pyspark.sql.types import DataType

# Squares of values up to this magnitude can be summed without overflowing a double, regardless of row count.
MAX_SAFE_TO_SQUARE = 1e140

MICROSECONDS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return a double literal that preserves the full precision of `value`."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def literal_sql(value: object, data_type: DataType) -> str:
    """Return a typed literal for a number, string or null. The value is hex-encoded, so it needs no escaping."""
    string_literal = (
        "NULL" if value is None else f"string(X'{str(value).encode().hex()}')"
    )
    return f"cast({string_literal} AS {data_type.simpleString()})"


def is_finite_sql(name: str) -> str:
    """Return a predicate that is true if the column is neither NaN nor infinite, and null if it is null."""
    return f"(abs(double({quoted(name)})) < double('inf'))"


def finite_sql(name: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinity with null."""
    return f"if({is_finite_sql(name)}, double({quoted(name)}), NULL)"


def utc_midnight_sql(name: str) -> str:
    """Return SQL that truncates a timestamp to UTC midnight in epoch microseconds, in any session time zone."""
    return f"(unix_micros({quoted(name)}) - pmod(unix_micros({quoted(name)}), {MICROSECONDS_PER_DAY}))"


def sample_sd_sql(value: str) -> str:
    """Return SQL for the sample standard deviation: null for fewer than two values, exactly 0 for a constant.

    Merging partial aggregates leaves `stddev_samp` of a constant slightly above zero, which would defeat a
    division-by-zero check. If squaring would overflow, the values are first scaled down by a power of two.
    """
    scale_factor = double_sql(2.0**-600)
    return f"""
        CASE WHEN count({value}) > 1 AND min({value}) = max({value}) THEN 0D
             WHEN greatest(max({value}), -min({value})) < {double_sql(MAX_SAFE_TO_SQUARE)} THEN stddev_samp({value})
             ELSE stddev_samp({value} * {scale_factor}) / {scale_factor} END
    """
