"""Tail probabilities for test statistics, which Spark SQL does not provide.

The column functions are Python UDFs, so apply them after aggregation, when there is one row per test.
"""

import itertools
import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

# Smaller probabilities are reported as 0, because doubles lose precision as they approach underflow.
MIN_P_VALUE = 1e-300

_CONVERGENCE_TOLERANCE = 1e-15
_LARGE_DF_THRESHOLD = 1e5


def chi_square_p_value(statistic: Column, df: Column) -> Column:
    """Return the upper-tail p-value of the chi-square distribution."""
    return _apply_to_columns(chi_square_tail, statistic, df)


def t_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of Student's t distribution."""
    return _apply_to_columns(t_tails, t, df)


def t_critical_value(level: float, df: Column) -> Column:
    """Return the two-sided critical t value: the half-width of the confidence interval in standard errors."""
    return _apply_to_columns(t_critical, lit(level), df)


def normal_two_sided_p_value(z: float) -> float:
    """Return P(|Z| > |z|) for a standard normal variable Z."""
    return _flush_to_zero(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_tail(statistic: float, df: float) -> float:
    """Return P(X > statistic) for a chi-square variable X, using the regularized upper incomplete gamma function."""
    a, x = df / 2, statistic / 2
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        terms = ((k * (a - k), x + 2 * k + 1 - a) for k in itertools.count(1))
        return _flush_to_zero(scale / _evaluate_continued_fraction(x + 1 - a, terms))
    total = term = 1 / a
    for k in itertools.count(1):
        term *= x / (a + k)
        total += term
        if term < total * _CONVERGENCE_TOLERANCE:
            break
    return 1 - scale * total


def t_tails(t: float, df: float) -> float:
    """Return P(|T| > |t|) for a Student's t variable T."""
    ratio = t * t / df
    if ratio == 0 or math.isinf(ratio):
        return float(ratio == 0)
    if df > _LARGE_DF_THRESHOLD:
        # Use Hill's (1970) normal approximation; the incomplete beta function below would lose precision here.
        z_squared = (df - 0.5) * math.log1p(ratio)
        return normal_two_sided_p_value(
            math.sqrt(z_squared) * (1 + (z_squared + 3) / (48 * (df - 0.5) ** 2))
        )
    if ratio > 3 / (df + 2):
        return _flush_to_zero(
            _regularized_incomplete_beta(1 / (1 + ratio), df / 2, 0.5)
        )
    return 1 - _regularized_incomplete_beta(ratio / (1 + ratio), 0.5, df / 2)


def t_critical(level: float, df: float) -> float:
    """Find the two-sided critical t value for confidence level `level` by bisection."""
    low, high = 0.0, 2.0
    while t_tails(high, df) > 1 - level:
        low, high = high, 2 * high
    while high - low > high * _CONVERGENCE_TOLERANCE:
        middle = (low + high) / 2
        low, high = (middle, high) if t_tails(middle, df) > 1 - level else (low, middle)
    return high


def _regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """Compute the regularized incomplete beta function, for `x` below roughly the mean of the distribution."""

    def terms() -> Iterable[tuple[float, float]]:
        for m in itertools.count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (
        a * _evaluate_continued_fraction(1.0, terms())
    )


def _evaluate_continued_fraction(
    b0: float, terms: Iterable[tuple[float, float]]
) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) for the given (a, b) terms using Lentz's method."""
    value, c, d = b0, b0, 0.0
    for a, b in terms:
        c = (b + a / c) or MIN_P_VALUE
        d = 1 / ((b + a * d) or MIN_P_VALUE)
        value *= c * d
        if not abs(c * d - 1) > _CONVERGENCE_TOLERANCE:
            break
    return value


def _flush_to_zero(probability: float) -> float:
    return probability if probability >= MIN_P_VALUE else 0.0


def _apply_to_columns(
    func: Callable[[float, float], float], value: Column, df: Column
) -> Column:
    @arrow_udf("double")
    def apply(values: pa.Array, dof: pa.Array) -> pa.Array:
        pairs = zip(
            values.fill_null(math.nan).to_pylist(), dof.fill_null(math.nan).to_pylist()
        )
        results = [
            func(x, n) if 0 < n < math.inf and not math.isnan(x) else None
            for x, n in pairs
        ]
        return pa.array(results, pa.float64())

    return apply(value.cast("double"), df.cast("double"))
