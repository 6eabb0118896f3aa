"""A fitted logistic model represented as a table, which can be saved and used for scoring without the training data.

The table has one row for the intercept, one per predictor and one per level seen in the training data:

    role         intercept, slope, category, or level
    place        1-based position of the predictor in the model; 0 for the intercept
    column_name  predictor name; null for the intercept
    level        the level as a string; null for other roles
    term_no      0-based feature vector index; null for the intercept, a category and its baseline
    coefficient  in log odds; 0 for a baseline, null for a term dropped as linearly dependent
    fill_value   imputed value for a numeric predictor; null if not imputed, NaN if no training row had a value
    n, converged number of training rows, and whether the fit converged to a finite maximum
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from purser.functions.sql import finite_sql, quoted
from purser.operators.joins import lookup_join
from purser.sources.schemas import enforce_schema
from purser.sources.store import StoredTable
from purser.workspace import materialize

SCORECARD_SCHEMA = (
    "role string, place int, column_name string, level string, term_no int, coefficient double, fill_value double,"
    " n long, converged boolean"
)

RESULT_COLUMNS = (
    "status",
    "feature_count",
    "feature_indices",
    "feature_values",
    "probability",
)


@dataclass(frozen=True)
class Scorecard:
    """The coefficient table of one model, or of several models with the same predictors, keyed by the `by` columns."""

    table: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Scorecard":
        """Load the latest scorecard at `location`, or the given `version`. Raise if the schema does not match."""
        stored_df = StoredTable(spark, location).read(version)
        schema = StructType.fromDDL(SCORECARD_SCHEMA)
        enforce_schema(stored_df, schema, f"the fit at {location}")
        return cls(
            materialize(stored_df),
            [name for name in stored_df.columns if name not in schema.names],
        )

    def save(self, location: str) -> None:
        """Atomically overwrite the scorecard at `location`. Previous versions are retained."""
        StoredTable(self.table.sparkSession, location).write(self.table)

    @property
    def converged(self) -> bool:
        """Whether every model in the table converged to a finite maximum."""
        return self.table.filter("role = 'intercept' AND NOT converged").isEmpty()

    def score(
        self, df: DataFrame, output_columns: Sequence[str] = RESULT_COLUMNS
    ) -> DataFrame:
        """Score each row of a batch or streaming DataFrame independently, adding or replacing `output_columns`.

        `status` is 'incomplete' if a predictor is missing and has no fill value, otherwise 'unseen' if a level was not
        in the training data or there were no training rows, otherwise 'scored'. Only scored rows get the positive-class
        `probability` and a sparse vector of size `feature_count`: the ascending indices and values of nonzero terms.

        Only predictor metadata is collected to the driver. Levels are joined, so categories can have any cardinality.
        """
        predictors_df = self.table.filter("role IN ('slope', 'category')").select(
            "place", "column_name", "role"
        )
        predictors = sorted(set(predictors_df.collect()))
        features_df = lookup_join(
            self._keyed(df), self._overall(), [*self.by, "_level"]
        )
        terms = []
        for position, name, role in predictors:
            is_slope = role == "slope"
            index_col = f"_number_{position}"
            weight_col = f"_weight_{position}"
            coefficients_df = self.table.filter(
                f"place = {position} AND role != 'category'"
            ).selectExpr(
                *self.by,
                "level AS _level",
                f"term_no AS {index_col}",
                f"nvl(coefficient, 0) AS {weight_col}",
                "fill_value AS _fill",
            )
            value_sql = (
                f"nvl({finite_sql(name)}, _fill)"
                if is_slope
                else f"nvl2({quoted(name)}, 1D, NULL)"
            )
            joined_df = lookup_join(
                self._keyed(features_df, None if is_slope else name),
                coefficients_df,
                [*self.by, "_level"],
            )
            features_df = joined_df.withColumn(
                f"_value_{position}", expr(value_sql)
            ).drop("_fill")
            terms.append((index_col, weight_col, f"_value_{position}"))
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in output_columns
        ]
        output_exprs = _results_sql(terms)
        status_df = features_df.withColumn("_status", _status(terms))
        return status_df.selectExpr(
            *passthrough_columns,
            *(f"{output_exprs[name]} AS {name}" for name in output_columns),
        )

    def _overall(self) -> DataFrame:
        intercept = expr("max(if(role = 'intercept', coefficient, NULL)) AS _intercept")
        summary_df = self.table.groupBy(*self.by).agg(
            intercept, expr("int(count(term_no)) AS _width")
        )
        return self._keyed(summary_df)

    @staticmethod
    def _keyed(df: DataFrame, category_col: str | None = None) -> DataFrame:
        """Add the `_level` join key, which is null for the intercept and slopes."""
        return df.withColumn(
            "_level",
            expr(f"string({'NULL' if category_col is None else quoted(category_col)})"),
        )


def feature_vector() -> Column:
    """Convert the sparse features from `Scorecard.score` to a vector for MLlib estimators; null for unscored rows."""
    vector_fields = "0Y AS type, feature_count AS size, feature_indices AS indices, feature_values AS values"
    # Spark cannot cast a struct to a vector, but it can parse one from JSON, which avoids Python on the executors.
    vector_json = expr(
        f"to_json(struct(nvl2(feature_indices, struct({vector_fields}), NULL) AS features))"
    )
    return from_json(vector_json, StructType().add("features", VectorUDT()))["features"]


def _status(terms: list[tuple[str, str, str]]) -> Column:
    has_missing = " OR ".join(["false", *(f"{value} IS NULL" for _, _, value in terms)])
    is_unseen = " OR ".join(
        ["_intercept IS NULL", *(f"{weight} IS NULL" for _, weight, _ in terms)]
    )
    return expr(
        f"CASE WHEN {has_missing} THEN 'incomplete' WHEN {is_unseen} THEN 'unseen' ELSE 'scored' END"
    )


def _results_sql(terms: list[tuple[str, str, str]]) -> dict[str, str]:
    indices = ", ".join(f"if({value} != 0, {index}, NULL)" for index, _, value in terms)
    values = ", ".join(
        f"if({value} != 0 AND {index} IS NOT NULL, {value}, NULL)"
        for index, _, value in terms
    )
    # Clamp each product, since two that overflow with opposite signs would sum to NaN.
    contributions = (
        f"greatest(least({weight} * {value}, 1e300), -1e300)"
        for _, weight, value in terms
    )
    score_exprs = {
        "feature_indices": f"array_compact(cast(array({indices}) AS array<int>))",
        "feature_values": f"array_compact(cast(array({values}) AS array<double>))",
        "probability": f"1 / (1 + exp(-({' + '.join(['_intercept', *contributions])})))",
    }
    masked_exprs = {
        name: f"if(_status = 'scored', {sql}, NULL)"
        for name, sql in score_exprs.items()
    }
    return {"status": "_status", "feature_count": "_width", **masked_exprs}
