"""Distributed operators for logistic regression: the materialized design matrix and likelihood aggregation over it.

The fit uses an internal parameterization chosen for speed and numerical stability. The highest-cardinality
categorical column (`widest`) has one coefficient per level and no reference level. It is index-encoded, so the cost
of a pass is independent of its cardinality. Every other categorical column drops its most frequent level, and numeric
predictors (`slopes`) are standardized. A rare reference level therefore never makes two columns nearly collinear.
`purser.operators.contrasts` maps these working coefficients back to the reported terms.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import explode, expr

from purser.functions.sql import double_sql, finite_sql, quoted
from purser.operators.frequencies import level_counts
from purser.operators.reshape import unpivot_numeric
from purser.operators.rows import drop_missing, filter_rows
from purser.operators.scaling import column_moments, moments_sql
from purser.parallel import run_concurrently
from purser.workspace import all_rows, freeze

_OUTCOME = "_outcome"
_WEIGHT = "_weight"
_FOLD = "_fold"
_MODEL = "_model"

# Single-level placeholder column that serves as the intercept when the model has no categorical columns.
_CONSTANT_CATEGORY = "_everyone"

# If at most this fraction of a column's information remains after elimination, treat it as rounding error.
RELATIVE_ROUNDING_TOLERANCE = 1e-14


class Predictor(NamedTuple):
    """A dummy variable for a categorical column other than `widest`, or a numeric predictor bounded by +-`reach`."""

    column: str
    level: str | None = None
    centre: float = 0.0
    scale: float = 1.0
    reach: float = 1.0
    fill: float | None = None


class Information(NamedTuple):
    """A symmetric information matrix, ordered by levels and then predictors.

    Levels are mutually exclusive, so their block is diagonal.
    """

    diagonal: np.ndarray
    border: np.ndarray
    corner: np.ndarray

    def within_levels(self) -> np.ndarray:
        """Return the Schur complement: the predictor block after eliminating the levels."""
        return self.corner - self.border.T @ (self.border / self.diagonal[:, None])

    def keeping(self, predictors: Sequence[int]) -> "Information":
        """Return the submatrix for all levels and the given predictors."""
        return Information(
            self.diagonal,
            self.border[:, predictors],
            self.corner[np.ix_(predictors, predictors)],
        )

    def length(self, step: np.ndarray) -> float:
        """Return the length of a step in standard errors (its Mahalanobis norm)."""
        level_part, predictor_part = np.split(step, [len(self.diagonal)])
        return float(
            np.sqrt(
                abs(
                    level_part**2 @ self.diagonal
                    + (2 * level_part @ self.border + predictor_part @ self.corner)
                    @ predictor_part
                )
            )
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system for `rhs`. Return all NaN if the matrix is numerically singular."""
        if not self._is_invertible():
            return np.full(len(rhs), np.nan)
        level_part, predictor_part = np.split(rhs, [len(self.diagonal)])
        predictor_part = np.linalg.solve(
            self.within_levels(),
            predictor_part - self.border.T @ (level_part / self.diagonal),
        )
        return np.concatenate(
            [
                (level_part - self.border @ predictor_part) / self.diagonal,
                predictor_part,
            ]
        )

    def inverse_diagonal(self) -> np.ndarray:
        """Return the diagonal of the inverse, or all NaN if the matrix is numerically singular."""
        if not self._is_invertible():
            return np.full(len(self.diagonal) + len(self.corner), np.nan)
        inverse = np.linalg.inv(self.within_levels())
        means = self.border / self.diagonal[:, None]
        return np.concatenate(
            [
                1 / self.diagonal + (means @ inverse * means).sum(axis=1),
                np.diag(inverse),
            ]
        )

    def _is_invertible(self) -> bool:
        try:
            pivots = (
                np.diag(np.linalg.cholesky(self.within_levels())) ** 2
                if self.diagonal.all()
                else None
            )
        except np.linalg.LinAlgError:
            return False
        return pivots is not None and bool(
            (pivots > RELATIVE_ROUNDING_TOLERANCE * np.diag(self.corner)).all()
        )


class Likelihood(NamedTuple):
    """The log-likelihood at a coefficient vector, with its gradient and information matrix."""

    value: float
    gradient: np.ndarray
    information: Information


class DesignColumns(NamedTuple):
    """The layout of the working coefficients: each level of `widest`, then each predictor.

    If `held_out` is set, the levels and predictors are derived from the rows outside that fold.
    """

    widest: str
    levels: tuple[str, ...]
    predictors: tuple[Predictor, ...]
    held_out: int | None = None

    @property
    def sum_sizes(self) -> list[int]:
        """The flattened sizes of the log-likelihood, the gradient and the three information matrix blocks."""
        n_levels = len(self.levels)
        n_predictors = len(self.predictors)
        return [
            1,
            n_levels + n_predictors,
            n_levels,
            n_levels * n_predictors,
            n_predictors**2,
        ]


class BlockAggregate(NamedTuple):
    """An aggregate to sum over the blocks of a design, with the same layout as a `Likelihood`."""

    columns: DesignColumns
    of_block: Callable[["_Block"], np.ndarray]


class FoldSpec(NamedTuple):
    """The column that assigns rows to cross-validation folds (numbered from 0), and the number of folds."""

    column: str
    count: int

    def training_rows(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each row for every fold except its own, storing that fold's number in column `name`."""
        other_folds_sql = (
            f"array_remove(sequence(0, {self.count - 1}), int({quoted(self.column)}))"
        )
        return df.withColumn(name, explode(expr(other_folds_sql)))


@dataclass(frozen=True)
class Design:
    """The complete cases of a table, materialized for repeated passes.

    Converting rows for Python costs more than the arithmetic on them, so it is done once: each row of `blocks`
    is a serialized Arrow batch. `outcomes` maps each categorical column to its sorted levels and their 0/1 counts.
    """

    blocks: DataFrame
    columns: DesignColumns
    outcomes: Mapping[str, Mapping[str, list[int]]]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        target: str,
        categories: Sequence[str],
        slopes: Sequence[str],
        weight: str | None = None,
    ) -> "Design":
        """Build a design from rows with a 0/1 target and no missing values. `weight` is a frequency weight column."""
        training_df = drop_missing(
            _prepare_training_rows(df, target, categories, slopes, weight)
        )
        category_cols = categories or [_CONSTANT_CATEGORY]
        blocks, counts, moments = run_concurrently(
            df.sparkSession,
            partial(freeze, training_df.mapInArrow(_serialize_blocks, "block binary")),
            partial(
                all_rows,
                level_counts(training_df, category_cols, [_OUTCOME], _WEIGHT),
                "the levels of the model",
            ),
            partial(column_moments, training_df, slopes),
        )
        return cls._described(blocks, category_cols, counts, moments.values(), {}, None)

    @classmethod
    def without_each(
        cls,
        folds: FoldSpec,
        df: DataFrame,
        target: str,
        categories: Sequence[str],
        slopes: Sequence[str],
        fill_values: Sequence[Mapping[str, float | None]],
    ) -> list["Design"]:
        """Build one design per held-out fold, imputing numeric predictors with that fold's `fill_values`.

        The rows are materialized once, before imputation, and all designs share those blocks.
        """
        labelled_df = _prepare_training_rows(
            df,
            target,
            categories,
            slopes,
            None,
            f"int({quoted(folds.column)}) AS {_FOLD}",
        )
        valid_df = drop_missing(
            labelled_df,
            [name for name in labelled_df.columns if name not in fill_values[0]],
        )
        fill_literals = {
            name: ", ".join(double_sql(fold_fills[name]) for fold_fills in fill_values)
            for name in fill_values[0]
        }
        imputed_cols = {
            name: expr(f"nvl({quoted(name)}, array({values})[{_MODEL}])")
            for name, values in fill_literals.items()
        }
        training_df = drop_missing(
            FoldSpec(_FOLD, folds.count)
            .training_rows(valid_df, _MODEL)
            .withColumns(imputed_cols)
        )
        category_cols = categories or [_CONSTANT_CATEGORY]

        def collect_moments() -> list[Row]:
            moment_exprs = (
                expr(f"{sql} AS {name}") for name, sql in moments_sql("value").items()
            )
            moment_rows = (
                unpivot_numeric(training_df, slopes, [_MODEL])
                .groupBy(_MODEL, "column_name")
                .agg(*moment_exprs)
                .collect()
            )
            return sorted(moment_rows, key=lambda row: slopes.index(row.column_name))

        def filter_by_fold(rows: list[Row], fold: int) -> list[Row]:
            return [row for row in rows if row[_MODEL] == fold]

        blocks, counts, moments = run_concurrently(
            df.sparkSession,
            partial(freeze, valid_df.mapInArrow(_serialize_blocks, "block binary")),
            partial(
                all_rows,
                level_counts(training_df, category_cols, [_OUTCOME, _MODEL], _WEIGHT),
                "the levels of the folds",
            ),
            collect_moments if slopes else list,
        )
        return [
            cls._described(
                blocks,
                category_cols,
                filter_by_fold(counts, fold),
                filter_by_fold(moments, fold),
                fold_fills,
                fold,
            )
            for fold, fold_fills in enumerate(fill_values)
        ]

    @classmethod
    def _described(
        cls,
        blocks: DataFrame,
        categories: Sequence[str],
        counts: list[Row],
        moments: Iterable[Row],
        fill_values: Mapping[str, float | None],
        held_out: int | None,
    ) -> "Design":
        outcomes = {name: {} for name in categories}
        for row in sorted(counts):
            outcomes[row.column_name].setdefault(row.level, [0, 0])[
                row[_OUTCOME]
            ] = row.n
        indexed_col, *dummy_cols = sorted(
            outcomes, key=lambda name: -len(outcomes[name])
        )
        predictors = []
        for name in dummy_cols:
            levels_by_frequency = sorted(
                outcomes[name].items(), key=lambda entry: -sum(entry[1])
            )
            predictors += [
                Predictor(name, level) for level, _ in levels_by_frequency[1:]
            ]
        for stats in moments:
            centre, scale = (
                (stats.mean, stats.sd) if stats.sd else (stats.min_value or 0.0, 1.0)
            )
            scaled_range = (
                stats.max_value / scale - stats.min_value / scale if stats.n else 0.0
            )
            predictors.append(
                Predictor(
                    stats.column_name,
                    None,
                    centre,
                    scale,
                    scaled_range,
                    fill_values.get(stats.column_name),
                )
            )
        return cls(
            blocks,
            DesignColumns(
                indexed_col, tuple(outcomes[indexed_col]), tuple(predictors), held_out
            ),
            outcomes,
        )

    @property
    def n(self) -> int:
        """The weighted row count."""
        return sum(map(sum, self.outcomes[self.columns.widest].values()))

    def likelihood_at(self, coefficients: np.ndarray) -> BlockAggregate:
        """Return an aggregate that evaluates the likelihood at the given working coefficients."""
        return BlockAggregate(self.columns, partial(_likelihood_sums, coefficients))

    def balanced_gram(self) -> BlockAggregate:
        """Return an aggregate whose information is the Gram matrix, weighting level combinations equally per block.

        Reweighting preserves linear dependencies between columns and stops frequent levels from dominating rare ones.
        """
        return BlockAggregate(self.columns, _balanced_sums)

    def runs_of_levels(self) -> DataFrame:
        """Return `(level, n, rows)` per block and level.

        `rows` packs each row's outcome (as +-1), weight and predictors as doubles.
        """
        return self.blocks.mapInArrow(
            partial(_split_blocks_by_level, self.columns),
            "level int, n long, rows binary",
        )


def sum_blocks(blocks: DataFrame, wanted: Sequence[BlockAggregate]) -> list[Likelihood]:
    """Compute the `wanted` aggregates in a single pass, including those of different designs that share the blocks.

    Each task emits one partial sum per output element and Spark merges them, so the size of the collected result
    depends only on the number of coefficients and aggregates.
    """
    partial_sums_df = blocks.mapInArrow(
        partial(_partition_sums, wanted), "place long, part double"
    )
    indices, totals = partial_sums_df.groupBy("place").sum("part").toArrow().columns
    end_offsets = np.cumsum([sum(columns.sum_sizes) for columns, _ in wanted])
    likelihoods = []
    for (columns, _), sums in zip(
        wanted,
        np.split(
            np.bincount(indices.to_numpy(), totals.to_numpy(), end_offsets[-1]),
            end_offsets,
        ),
    ):
        n_predictors = len(columns.predictors)
        (value,), gradient, diagonal, border, corner = np.split(
            sums, np.cumsum(columns.sum_sizes[:-1])
        )
        information = Information(
            diagonal,
            border.reshape(n_predictors, len(diagonal)).T,
            corner.reshape(n_predictors, n_predictors),
        )
        likelihoods.append(Likelihood(value, gradient, information))
    return likelihoods


def row_terms(
    signs: np.ndarray, weights: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's weighted log-likelihood, residual and variance. Stable for probabilities near 0 or 1."""
    margins = signs * log_odds
    min_odds = np.exp(-np.abs(margins))
    min_prob = min_odds / (1 + min_odds)
    log_likelihoods = weights * (np.minimum(margins, 0) - np.log1p(min_odds))
    residuals = weights * signs * np.where(margins > 0, min_prob, 1 - min_prob)
    return log_likelihoods, residuals, weights * min_prob * (1 - min_prob)


def _prepare_training_rows(
    df: DataFrame,
    target: str,
    categories: Sequence[str],
    slopes: Sequence[str],
    weight: str | None,
    *extra_exprs: str,
) -> DataFrame:
    """Select rows with a 0/1 target and a positive weight.

    Categorical columns are cast to strings, and numeric predictors to finite doubles or null.
    """
    weight_sql = "1L" if weight is None else f"bigint({quoted(weight)})"
    return filter_rows(
        df, f"{quoted(target)} IN (0, 1)", f"{weight_sql} > 0"
    ).selectExpr(
        f"tinyint({quoted(target)}) AS {_OUTCOME}",
        f"{weight_sql} AS {_WEIGHT}",
        *(
            [f"string({name}) AS {name}" for name in map(quoted, categories)]
            or [f"'' AS {_CONSTANT_CATEGORY}"]
        ),
        *(f"{finite_sql(name)} AS {quoted(name)}" for name in slopes),
        *extra_exprs,
    )


class _Block:
    """A batch as NumPy arrays: each row's level index in `widest`, and an `(n_predictors, n_rows)` matrix."""

    def __init__(
        self, rows: pa.RecordBatch, columns: DesignColumns, levels: pa.Array
    ) -> None:
        if columns.held_out is not None:
            rows = _exclude_held_out_fold(rows, columns)
        self.rows, self.n_levels = rows, len(levels)
        self.signs = 2.0 * rows[_OUTCOME].to_numpy() - 1
        self.weights = rows[_WEIGHT].to_numpy().astype(float)
        indexed_col = rows[columns.widest]
        self.level = (
            pc.index_in(indexed_col.dictionary, levels)
            .take(indexed_col.indices)
            .to_numpy()
            .astype(np.intp)
        )
        self.matrix = np.empty((len(columns.predictors), rows.num_rows))
        for values, predictor in zip(self.matrix, columns.predictors):
            column = rows[predictor.column]
            if predictor.level is None:
                values[:] = (column.to_numpy() - predictor.centre) / predictor.scale
            else:
                values[:] = (
                    column.indices.to_numpy()
                    == column.dictionary.index(predictor.level).as_py()
                )

    def sums(
        self, log_likelihood: float, residuals: np.ndarray, variances: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood, gradient and information matrix blocks as one flat array."""
        sum_by_level = partial(np.bincount, self.level, minlength=self.n_levels)
        weighted = self.matrix * variances
        information = [
            sum_by_level(variances),
            *map(sum_by_level, weighted),
            (weighted @ self.matrix.T).ravel(),
        ]
        return np.concatenate(
            [
                [log_likelihood],
                sum_by_level(residuals),
                self.matrix @ residuals,
                *information,
            ]
        )


def _exclude_held_out_fold(
    rows: pa.RecordBatch, columns: DesignColumns
) -> pa.RecordBatch:
    fill_values = {
        predictor.column: predictor.fill
        for predictor in columns.predictors
        if predictor.fill is not None
    }
    imputed_cols = {
        name: (
            rows[name].fill_null(fill_values[name])
            if name in fill_values
            else rows[name]
        )
        for name in rows.schema.names
    }
    return (
        pa.record_batch(imputed_cols)
        .filter(pc.not_equal(rows[_FOLD], columns.held_out))
        .drop_null()
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            column if pa.types.is_primitive(column.type) else column.dictionary_encode()
            for column in batch
        ]
        encoded_batch = pa.record_batch(columns, batch.schema.names)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded_batch.schema) as writer:
            writer.write_batch(encoded_batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.ipc.open_stream(payload.as_py()).read_next_batch()
        for batch in batches
        for payload in batch["block"]
    )


def _partition_sums(
    wanted: Sequence[BlockAggregate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(sum(columns.sum_sizes)) for columns, _ in wanted]
    by_design = groupby(zip(wanted, totals), lambda entry: entry[0].columns)
    designs = [
        (columns, pa.array(columns.levels, pa.string()), list(entries))
        for columns, entries in by_design
    ]
    for rows in _deserialize_blocks(batches):
        for columns, levels, entries in designs:
            block = _Block(rows, columns, levels)
            for aggregate, total in entries:
                total += aggregate.of_block(block)
    sums = np.concatenate(totals)
    indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": indices, "part": sums[indices]})


def _split_blocks_by_level(
    columns: DesignColumns, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    levels = pa.array(columns.levels, pa.string())
    for block in (
        _Block(rows, columns, levels) for rows in _deserialize_blocks(batches)
    ):
        sorted_rows = np.column_stack([block.signs, block.weights, block.matrix.T])[
            np.argsort(block.level, kind="stable")
        ]
        unique_levels, counts = np.unique(block.level, return_counts=True)
        chunks = pa.array(
            (
                chunk.tobytes()
                for chunk in np.split(sorted_rows, np.cumsum(counts))[:-1]
            ),
            pa.binary(),
        )
        yield pa.record_batch(
            {"level": unique_levels.astype(np.int32), "n": counts, "rows": chunks}
        )


def _likelihood_sums(coefficients: np.ndarray, block: _Block) -> np.ndarray:
    log_odds = coefficients[block.level] + coefficients[block.n_levels :] @ block.matrix
    log_likelihoods, residuals, variances = row_terms(
        block.signs, block.weights, log_odds
    )
    return block.sums(log_likelihoods.sum(), residuals, variances)


def _balanced_sums(block: _Block) -> np.ndarray:
    group_ids = np.zeros(block.rows.num_rows, np.int64)
    for column in block.rows.columns:
        if pa.types.is_dictionary(column.type):
            group_ids = pd.factorize(group_ids << 32 | column.indices.to_numpy())[0]
    return block.sums(
        0.0, np.zeros(len(group_ids)), 1 / np.bincount(group_ids)[group_ids]
    )
