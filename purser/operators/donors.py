"""Hot-deck imputation: fill each missing value from the most similar row, so imputed values retain their variance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from purser.functions.sql import quoted
from purser.operators.nearest import nearest_join
from purser.operators.rows import drop_missing
from purser.workspace import stage


def impute_from_donors(
    df: DataFrame,
    column: str,
    valid_condition: str,
    keys: Sequence[str],
    match_column: str,
    id_column: str,
) -> DataFrame:
    """Impute `column` wherever the SQL `valid_condition` is not true, and record each row's donor in `donor_id`.

    A donor is a valid row with no missing `keys` and a numeric value in `match_column`. Each recipient is matched to
    the donor with the same keys and the nearest `match_column` value, then the nearest ID; ties at either step go to
    the lower value. Donors can be reused. Rows without a donor get null. IDs must be unique and numeric, and `df`
    should be cheap to scan.

    Matching uses two nearest-value joins, which avoids a join explosion on large groups or very frequent values.
    """
    donors_df = drop_missing(
        df.filter(valid_condition), [*keys, match_column]
    ).withColumn("_match", col(quoted(match_column)))
    candidates_df = stage(
        donors_df.select(*map(quoted, keys), quoted(match_column)).distinct()
    )
    matched_df = stage(
        nearest_join(
            df.filter(f"({valid_condition}) IS NOT TRUE"),
            candidates_df,
            keys,
            match_column,
            {match_column: "_match"},
        )
    )
    imputed_df = nearest_join(
        matched_df,
        donors_df,
        [*keys, "_match"],
        id_column,
        {column: column, id_column: "donor_id"},
    )
    return (
        df.filter(valid_condition)
        .withColumn("donor_id", lit(None))
        .unionByName(imputed_df.drop("_match"))
    )
