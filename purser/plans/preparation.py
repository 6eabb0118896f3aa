"""Preprocessing pipeline from raw records to model input, fitted once on a training set and saved for reuse.

Preprocessing new records with their own medians, outlier fences and z-scores would cause training-serving skew and
make each record depend on the rest of its batch. A `Preparation` holds all the fitted parameters, so a later session
can transform a table or a stream exactly like the training set, without reading the training data.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.operators.scaling import column_moments, standardize
from purser.operators.vectors import VECTOR_COLUMNS, VectorLayout
from purser.parallel import run_concurrently
from purser.plans import features, rules
from purser.plans.cleaning import GroupedCleaner, SimpleCleaner
from purser.plans.traits import (
    distinct_passengers,
    with_family_features,
    with_derived_columns,
)
from purser.sources.schemas import HOLDOUT_SCHEMA, PASSENGER_SCHEMA, enforce_schema
from purser.sources.store import StoredTable
from purser.workspace import create_local_df, materialize, stage

CLEANERS = {"grouped": GroupedCleaner, "simple": SimpleCleaner}

# Numeric features in vector order. Simple cleaning appends its cabin flag, and the categorical levels come last.
VECTOR_MEASURES = (
    *(f"{name}_z" for name in rules.SCALED_FEATURES),
    "fare_log",
    "sibsp",
    "parch",
    "is_alone",
)

# Columns used for fitting. The outcome is excluded to prevent target leakage.
FIT_COLUMNS = tuple(
    name
    for name in features.GROUPED_RECIPE.columns
    if name not in ("passenger_id", "survived")
)


@dataclass(frozen=True)
class Preparation:
    """Fitted parameters: imputation values, outlier fences, means and standard deviations, and categorical levels."""

    cleaner: GroupedCleaner | SimpleCleaner
    fences: DataFrame
    moments: DataFrame
    layout: VectorLayout

    @classmethod
    def learn(cls, records: DataFrame, strategy: str = "grouped") -> "Preparation":
        """Fit the pipeline on the deduplicated passengers of a raw dataset, using one of the `CLEANERS`."""
        if strategy not in CLEANERS:
            raise ValueError(f"strategy must be one of {', '.join(CLEANERS)}")
        spark = records.sparkSession
        validated_df = enforce_schema(records, HOLDOUT_SCHEMA, "the training list")
        passengers = with_family_features(
            stage(distinct_passengers(validated_df, FIT_COLUMNS))
        )
        cleaner = CLEANERS[strategy].learn(passengers)
        cleaned_df = cleaner.apply(passengers)
        fences = features.fit_fences(cleaned_df)
        features_df = features.with_features(cleaned_df, fences)
        numeric_cols = [
            *VECTOR_MEASURES,
            *(["cabin_available"] if strategy == "simple" else []),
        ]
        moments, layout = run_concurrently(
            spark,
            partial(column_moments, features_df, rules.SCALED_FEATURES),
            partial(
                VectorLayout.learn,
                features_df,
                numeric_cols,
                features.CATEGORIES,
                features.LEVEL_ORDERS,
            ),
        )
        moment_rows = ((name, row.mean, row.sd) for name, row in moments.items())
        return cls(
            cleaner,
            fences,
            create_local_df(
                spark, moment_rows, "column_name string, mean double, sd double"
            ),
            layout,
        )

    def save(self, location: str) -> None:
        """Atomically save all the fitted tables as a new version at `location`. Earlier versions are retained."""
        spark = self.fences.sparkSession
        constants = self.cleaner.constants
        schema = (
            StructType([PASSENGER_SCHEMA[name] for name in constants])
            .add("strategy", "string")
            .add("rules", "string")
        )
        tables = {
            "settings": create_local_df(
                spark, [(*constants.values(), self.strategy, _rules_hash())], schema
            ),
            "fences": self.fences,
            "moments": self.moments,
            "layout": self.layout.table,
        }
        if self.strategy == "grouped":
            tables |= {
                f"{fill.column}_fills": values
                for fill, values in self.cleaner.fill_values.items()
            }

        def write_tables(folder: str) -> None:
            run_concurrently(
                spark,
                *(
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in tables.items()
                ),
            )

        StoredTable(spark, location).add_version(write_tables)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Preparation":
        """Load the given version of the pipeline saved at `location`, or the latest by default.

        Raises `ValueError` if it was fitted under different `rules`, since its parameters would no longer be valid.
        """
        if (folder := StoredTable(spark, location).folder(version)) is None:
            raise FileNotFoundError(f"{location} holds no such preparation")

        def read_table(name: str) -> DataFrame:
            return materialize(spark.read.parquet(f"{folder}/{name}"))

        constants = read_table("settings").first().asDict()
        if constants.pop("rules") != _rules_hash():
            raise ValueError(
                f"the preparation at {location} was learned under other rules; learn it again"
            )
        fills = rules.GROUP_FILLS if constants.pop("strategy") == "grouped" else ()
        table_names = (
            "fences",
            "moments",
            "layout",
            *(f"{fill.column}_fills" for fill in fills),
        )
        fences, moments, layout, *fill_values = run_concurrently(
            spark, *(partial(read_table, name) for name in table_names)
        )
        cleaner = (
            GroupedCleaner(constants, dict(zip(fills, fill_values)))
            if fills
            else SimpleCleaner(constants)
        )
        return cls(cleaner, fences, moments, VectorLayout(layout))

    @property
    def strategy(self) -> str:
        """The cleaner's key in `CLEANERS`."""
        return next(
            name
            for name, cleaner_cls in CLEANERS.items()
            if isinstance(self.cleaner, cleaner_cls)
        )

    def features(self, records: DataFrame) -> DataFrame:
        """Clean raw batch or streaming records and add derived columns, features and z-scores.

        Rows are transformed independently, none are added or dropped, and extra columns pass through. A value stays null
        if the training set gave no imputation value for it. Z-scores are null for features with zero training variance.
        """
        enforce_schema(records, HOLDOUT_SCHEMA, "the records to prepare")
        features_df = features.with_features(
            self.cleaner.apply(with_derived_columns(records)), self.fences
        )
        return standardize(
            features_df,
            rules.SCALED_FEATURES,
            {row.column_name: row for row in self.moments.collect()},
        )

    def vectors(self, records: DataFrame) -> DataFrame:
        """Return the output of `features` with a sparse vector per record; see `VectorLayout.encode`."""
        return self.layout.encode(self.features(records))


def store_vectors(records: DataFrame, location: str, output: str) -> DataFrame:
    """Overwrite the table at `output` with one feature vector per passenger, using the pipeline saved at `location`."""
    vectors_df = Preparation.load(records.sparkSession, location).vectors(
        distinct_passengers(records, HOLDOUT_SCHEMA.names)
    )
    return StoredTable(records.sparkSession, output).write(
        vectors_df.select("passenger_id", *VECTOR_COLUMNS)
    )


def _rules_hash() -> str:
    """Hash the static rules that are applied to records alongside the fitted parameters."""
    port_rules = rules.PORTS, rules.UNKNOWN_PORTS, rules.DEFAULT_PORT
    derivation_rules = (
        rules.AGE_BANDS,
        rules.AGE_BREAKS,
        rules.TITLE_PATTERN,
        rules.TITLE_GROUPS,
    )
    return hashlib.sha256(
        repr(
            (port_rules, derivation_rules, rules.GROUP_FILLS, rules.SCALED_FEATURES)
        ).encode()
    ).hexdigest()
