"""Sparse feature vectors, with a layout that is fitted on one DataFrame and applied to any batch or streaming DataFrame.

The layout is itself a DataFrame, so it can be persisted and supports categorical columns of any cardinality:

    role         measure (numeric column), category (categorical column), or level
    place        zero-based column position, with numeric columns before categorical columns
    column_name  name of the numeric or categorical column
    level        the level as a string; null for the other roles
    feature_no   zero-based vector index; null for category rows and for each column's first (baseline) level
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructType

from purser.functions.sql import finite_sql, literal_sql, quoted
from purser.operators.encoding import Levels, distinct_values
from purser.operators.joins import lookup_join
from purser.workspace import create_local_df, materialize

LAYOUT_SCHEMA = (
    "role string, place int, column_name string, level string, feature_no int"
)

VECTOR_COLUMNS = (
    "feature_count",
    "feature_indices",
    "feature_values",
    "missing_columns",
    "unseen_columns",
)


@dataclass(frozen=True)
class VectorLayout:
    """Mapping from numeric columns and categorical levels to feature vector indices."""

    table: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        level_orders: Levels | None = None,
    ) -> "VectorLayout":
        """Assign indices to the numeric columns, then to the non-baseline levels in `df`, in `distinct_values` order.

        Only the categorical columns are read, so the numeric columns do not need to exist in `df` yet.
        """
        if len({*numeric_cols, *categorical_cols}) < len(numeric_cols) + len(
            categorical_cols
        ):
            raise ValueError("a column can enter a vector only once")
        column_rows = [
            *(
                ("measure", position, name, None, position)
                for position, name in enumerate(numeric_cols)
            ),
            *(
                ("category", position, name, None, None)
                for position, name in enumerate(categorical_cols, len(numeric_cols))
            ),
        ]
        layout_df = create_local_df(df.sparkSession, column_rows, LAYOUT_SCHEMA)
        if categorical_cols:
            layout_df = materialize(
                layout_df.union(
                    _index_levels(df, categorical_cols, level_orders, len(numeric_cols))
                )
            )
        return cls(layout_df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add or overwrite the `VECTOR_COLUMNS` in a batch or streaming DataFrame. Rows are encoded independently.

        Each vector holds, in ascending index order, every finite numeric value (including zeros) and a 1 for every
        non-baseline level. Skipped columns are listed in `missing_columns` if their value is null or non-finite, and in
        `unseen_columns` if their level is not in the layout. Use `purser.operators.scorecard.feature_vector` to convert
        the result to an MLlib vector.

        Only column metadata is collected to the driver. Levels are resolved with lookup joins.
        """
        columns_df = self.table.filter("role != 'level'").select(
            "place", "column_name", "role"
        )
        joined_df = df
        indices = []
        values = []
        missing = []
        unseen = []
        for position, name, role in sorted(columns_df.collect()):
            name_literal = literal_sql(name, StringType())
            if role == "measure":
                indices.append(f"nvl2({finite_sql(name)}, {position}, NULL)")
                values.append(finite_sql(name))
                missing.append(f"nvl2({finite_sql(name)}, NULL, {name_literal})")
            else:
                index_col = f"_number_{position}"
                levels_df = self.table.filter(f"role = 'level' AND place = {position}")
                lookup_df = levels_df.selectExpr(
                    "level AS _level", f"nvl(feature_no, -1) AS {index_col}"
                )
                joined_df = lookup_join(
                    joined_df.withColumn("_level", expr(f"string({quoted(name)})")),
                    lookup_df,
                    ["_level"],
                )
                indices.append(f"if({index_col} >= 0, {index_col}, NULL)")
                values.append(f"if({index_col} >= 0, 1D, NULL)")
                missing.append(f"nvl2({quoted(name)}, NULL, {name_literal})")
                unseen.append(
                    f"if({quoted(name)} IS NOT NULL AND {index_col} IS NULL, {name_literal}, NULL)"
                )
        n_features = self.table.filter("feature_no IS NOT NULL").count()
        array_specs = (
            (indices, "int"),
            (values, "double"),
            (missing, "string"),
            (unseen, "string"),
        )
        arrays = (
            f"array_compact(cast(array({', '.join(exprs)}) AS array<{dtype}>))"
            for exprs, dtype in array_specs
        )
        input_cols = (quoted(name) for name in df.columns if name not in VECTOR_COLUMNS)
        return joined_df.selectExpr(
            *input_cols,
            *(
                f"{sql} AS {name}"
                for name, sql in zip(VECTOR_COLUMNS, [n_features, *arrays])
            ),
        )


def _index_levels(
    df: DataFrame,
    categorical_cols: Sequence[str],
    level_orders: Levels | None,
    n_numeric: int,
) -> DataFrame:
    """Build the layout rows for the levels. Only each column's level count is collected, to compute index offsets."""
    codes_df = distinct_values(df, categorical_cols, level_orders).filter(
        "level IS NOT NULL"
    )
    level_counts = dict(codes_df.groupBy("column_name").count().collect())
    offsets = []
    next_index = n_numeric
    for position, name in enumerate(categorical_cols, n_numeric):
        offsets.append((name, position, next_index))
        next_index += level_counts.get(name, 1) - 1
    offsets_df = create_local_df(
        df.sparkSession, offsets, "column_name string, place int, start long"
    )
    new_cols = {
        "role": lit("level"),
        "feature_no": expr("int(if(code > 1, start + code - 2, NULL))"),
    }
    return (
        lookup_join(codes_df, offsets_df, ["column_name"])
        .withColumns(new_cols)
        .select(*StructType.fromDDL(LAYOUT_SCHEMA).names)
    )
