"""Profile likelihood of a high-cardinality model, as a function of a few levels and the other predictors.

Levels are mutually exclusive, so each can be optimized independently once the other coefficients are fixed. The
design is partitioned by level, and the executors profile out every level that a trial does not fix. The result size
per trial does not grow with the number of levels, so a single pass can evaluate trials for all of them.

A trial barely changes the log-odds of rows in its free levels. Their sums are approximated by a cubic Taylor expansion
around the maximum likelihood estimate (MLE) wherever the remainder bound allows, which avoids re-evaluating each row
for every trial.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from purser.operators.design import Design, Information, Likelihood, row_terms
from purser.operators.joins import lookup_join
from purser.operators.skew import get_shuffle_partitions
from purser.workspace import freeze, materialize, stage

# Target number of rows per part of a level. A level that fits in a single part is optimized locally.
PART_ROWS = 10_000

# Batch size in rows times trials, chosen to fit in the CPU cache.
CELLS_AT_ONCE = 2**15

# Per-level Newton iteration stops below this step size in log-odds. The sums are then corrected for the final step.
FINAL_STEP = 1e-4
MAX_STEPS = 50

# A level split across parts gets only that final step, from its initial guess. Above this error, it is not enough.
TOLERATED_ERROR = 1e-7

# Maximum Taylor approximation error in a trial's log-likelihood, summed over all parts.
EXPANSION_ERROR = 1e-7


class Trial(NamedTuple):
    """A point to evaluate: the indices of the fixed levels, and their coefficients followed by all predictors'."""

    levels: list[int]
    coefficients: np.ndarray


class _TrialBatch(NamedTuple):
    """Trials packed into arrays, padded with level -1.

    `origins` and `responses` define the linear initial guess for each level's optimal coefficient. `best_slopes` and
    `total_variance` are the predictor coefficients and the sum of all row variances at the MLE.
    """

    levels: np.ndarray
    values: np.ndarray
    slopes: np.ndarray
    origins: np.ndarray
    responses: np.ndarray
    best_slopes: np.ndarray
    total_variance: float

    @property
    def sizes(self) -> list[int]:
        """The flattened sizes of a trial's log-likelihood, error, gradient and corner block; fixed levels follow."""
        return [1, 1, self.slopes.shape[1], self.slopes.shape[1] ** 2]


@dataclass(frozen=True)
class ByLevel:
    """A design split into single-level parts, with the coefficients and likelihood at the MLE."""

    parts: DataFrame
    coefficients: np.ndarray
    maximum: Likelihood

    @classmethod
    def of(
        cls, design: Design, coefficients: np.ndarray, maximum: Likelihood
    ) -> "ByLevel":
        """Repartition the design by level once, salting large levels into as many parts as needed."""
        chunks_df = stage(
            design.runs_of_levels().withColumn(
                "lot", xxhash64("rows", monotonically_increasing_id())
            )
        )
        part_counts_df = materialize(
            chunks_df.groupBy("level").agg(
                ceil(F.sum("n") / PART_ROWS).alias("n_parts")
            )
        )
        salted_df = lookup_join(chunks_df, part_counts_df, ["level"]).withColumn(
            "part", pmod("lot", "n_parts")
        )
        repartitioned_df = salted_df.repartition(
            get_shuffle_partitions(chunks_df.sparkSession), "level", "part"
        )
        parts_df = repartitioned_df.groupBy("level", "part", "n_parts").agg(
            collect_list("rows").alias("runs")
        )
        sorted_df = parts_df.sortWithinPartitions("level").selectExpr(
            "level", "n_parts = 1 AS is_whole", "runs"
        )
        return cls(freeze(sorted_df), coefficients, maximum)

    def at_maximum(
        self, fixed_level_sets: Sequence[list[int]]
    ) -> Iterator[tuple[list[int], Likelihood]]:
        """For each set of levels, yield the level and predictor indices and their profile likelihood at the MLE."""
        (value, gradient, information), schur_complement = (
            self.maximum,
            self.maximum.information.within_levels(),
        )
        for levels in fixed_level_sets:
            diagonal = information.diagonal[levels]
            border = information.border[levels]
            indices = [*levels, *range(len(information.diagonal), len(gradient))]
            corner = schur_complement + border.T @ (border / diagonal[:, None])
            yield indices, Likelihood(
                value, gradient[indices], Information(diagonal, border, corner)
            )

    def likelihoods(self, trials: Sequence[Trial]) -> list[tuple[Likelihood, bool]]:
        """Return each trial's profile likelihood and whether its error is within tolerance, in a single pass."""
        trial_batch = self._packed(trials)
        partial_sums_df = self.parts.mapInArrow(
            partial(_aggregate_level_parts, trial_batch), "level int, sums binary"
        )
        repartitioned_df = partial_sums_df.repartition("level").sortWithinPartitions(
            "level"
        )
        contributions_df = repartitioned_df.mapInArrow(
            partial(_finalize_split_levels, trial_batch), "place long, share double"
        )
        indices, totals = (
            contributions_df.groupBy("place").sum("share").toArrow().columns
        )
        n_predictors = trial_batch.slopes.shape[1]
        sums = np.zeros(
            (
                len(trials),
                sum(trial_batch.sizes)
                + trial_batch.levels.shape[1] * (2 + n_predictors),
            )
        )
        sums.flat[indices.to_numpy()] = totals.to_numpy()
        results = []
        for trial, row in zip(trials, sums):
            (value,), (error,), gradient, corner, level_sums = np.split(
                row, np.cumsum(trial_batch.sizes)
            )
            fixed_sums = level_sums.reshape(-1, 2 + n_predictors)[: len(trial.levels)]
            information = Information(
                fixed_sums[:, 1],
                fixed_sums[:, 2:],
                corner.reshape(n_predictors, n_predictors),
            )
            results.append(
                (
                    Likelihood(
                        value, np.append(fixed_sums[:, 0], gradient), information
                    ),
                    error < TOLERATED_ERROR,
                )
            )
        return results

    def _packed(self, trials: Sequence[Trial]) -> _TrialBatch:
        information = self.maximum.information
        shape = (len(trials), max(len(trial.levels) for trial in trials))
        levels = np.full(shape, -1)
        values = np.zeros(shape)
        for i, (fixed_levels, coefficients) in enumerate(trials):
            levels[i, : len(fixed_levels)], values[i, : len(fixed_levels)] = (
                fixed_levels,
                coefficients[: len(fixed_levels)],
            )
        slopes = np.array(
            [coefficients[len(fixed_levels) :] for fixed_levels, coefficients in trials]
        )
        mle_levels, mle_slopes = np.split(
            self.coefficients, [len(information.diagonal)]
        )
        sensitivities = -information.border / information.diagonal[:, None]
        intercepts = mle_levels - sensitivities @ mle_slopes
        return _TrialBatch(
            levels,
            values,
            slopes,
            intercepts,
            sensitivities,
            mle_slopes,
            information.diagonal.sum(),
        )


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _aggregate_level_parts(
    trials: _TrialBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for each split level, then the finalized total of unsplit levels under a negative key."""

    def to_record_batch(level: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"level": pa.array([level], pa.int32()), "sums": [sums.tobytes()]}
        )

    finalized_total = 0
    for (level, is_whole), parts in groupby(
        _batches_to_tuples(batches), itemgetter(0, 1)
    ):
        part_arrays = (
            np.frombuffer(b"".join(chunks)).reshape(-1, 2 + trials.slopes.shape[1])
            for *_, chunks in parts
        )
        sums = sum(_part_sums(trials, level, is_whole, rows) for rows in part_arrays)
        if is_whole:
            finalized_total += _eliminate_level(trials, level, sums)
        else:
            yield to_record_batch(level, sums)
    if np.ndim(finalized_total):
        yield to_record_batch(-1 - level, finalized_total)


def _finalize_split_levels(
    trials: _TrialBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1)
    for level, rows in groupby(_batches_to_tuples(batches), itemgetter(0)):
        sums = sum(
            np.frombuffer(payload).reshape(len(trials.slopes), -1)
            for _, payload in rows
        )
        total = total + (sums if level < 0 else _eliminate_level(trials, level, sums))
    indices = np.flatnonzero(total)
    yield pa.record_batch({"place": indices, "share": total.flat[indices]})


def _part_sums(
    trials: _TrialBatch, level: int, is_whole: bool, rows: np.ndarray
) -> np.ndarray:
    """Return one row per trial: log-likelihood, gradient and information, with the level before the predictors."""
    signs = rows[:, 0]
    weights = rows[:, 1]
    predictors = rows[:, 2:]
    design_matrix = np.column_stack([np.ones(len(rows)), predictors])
    products = np.column_stack(
        [
            design_matrix,
            (predictors[:, :, None] * predictors[:, None]).reshape(len(rows), -1),
        ]
    )
    is_fixed = trials.levels == level
    is_free = ~is_fixed.any(axis=1)
    initial_guesses = trials.origins[level] + trials.slopes @ trials.responses[level]
    initial_guesses[~is_free] = trials.values[is_fixed]
    mle = np.append(
        trials.origins[level] + trials.best_slopes @ trials.responses[level],
        trials.best_slopes,
    )
    deltas = np.column_stack([initial_guesses, trials.slopes]) - mle
    sums, is_accurate = _approximate_part_sums(
        signs, weights, products, mle, deltas, EXPANSION_ERROR / trials.total_variance
    )
    fallback_indices = np.flatnonzero(~is_accurate)
    batch_size = max(CELLS_AT_ONCE // len(rows), 1)
    for start in range(0, len(fallback_indices), batch_size):
        batch_indices = fallback_indices[start : start + batch_size]
        log_odds = (
            initial_guesses[batch_indices, None]
            + trials.slopes[batch_indices] @ predictors.T
        )
        for _ in range(MAX_STEPS):
            log_likelihoods, residuals, variances = row_terms(signs, weights, log_odds)
            steps = (
                is_free[batch_indices]
                * residuals.sum(axis=1)
                / variances.sum(axis=1).clip(min=1e-100)
            )
            if not is_whole or np.abs(steps).max() < FINAL_STEP:
                break
            # Logarithmic damping guarantees that the Newton step never overshoots (Bach, 2010).
            log_odds += (np.sign(steps) * np.log1p(np.abs(steps)))[:, None]
        sums[batch_indices] = np.column_stack(
            [
                log_likelihoods.sum(axis=1),
                residuals @ design_matrix,
                variances @ products,
            ]
        )
    return sums


def _approximate_part_sums(
    signs: np.ndarray,
    weights: np.ndarray,
    products: np.ndarray,
    mle: np.ndarray,
    deltas: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate `_part_sums` at `mle` plus each delta using a cubic Taylor expansion.

    Also returns a mask of the trials whose error is within `tolerance` times the sum of the row variances.

    The fourth derivative of a row's log-likelihood is bounded by its variance, which grows by less than a factor of 3
    when its log-odds change by less than 1. The remainder is therefore bounded in terms of the quadratic term and the
    maximum change in any row's log-odds.
    """
    design_matrix = products[:, : len(mle)]
    skews = -np.tanh(design_matrix @ mle / 2)
    log_likelihoods, residuals, variances = row_terms(
        signs, weights, design_matrix @ mle
    )
    information_deltas = deltas @ ((design_matrix.T * (variances * skews)) @ products)
    level_row = information_deltas[:, : len(mle)]
    corner = information_deltas[:, len(mle) :].reshape(
        len(deltas), len(mle) - 1, len(mle) - 1
    )
    cubic_slope_terms = level_row[:, 1:] * deltas[:, :1] + np.einsum(
        "tij,tj->ti", corner, deltas[:, 1:]
    )
    linear = residuals @ design_matrix
    quadratic = deltas @ ((design_matrix.T * variances) @ design_matrix)
    cubic = np.column_stack([(level_row * deltas).sum(axis=1), cubic_slope_terms])
    value = log_likelihoods.sum() + ((linear - quadratic / 2 - cubic / 6) * deltas).sum(
        axis=1
    )
    sums = np.column_stack(
        [
            value,
            linear - quadratic - cubic / 2,
            variances @ products + information_deltas,
        ]
    )

    low = design_matrix.min(axis=0)
    high = design_matrix.max(axis=0)
    max_change = (
        (np.abs(deltas @ (high + low)) + np.abs(deltas) @ (high - low)) / 2
    ).clip(max=1)
    remainder = (quadratic * deltas).sum(axis=1) * max_change**2 / 8
    return sums, (max_change < 1) & (remainder < tolerance * variances.sum())


def _eliminate_level(trials: _TrialBatch, level: int, sums: np.ndarray) -> np.ndarray:
    """Return a level's total contribution to each trial: unchanged if fixed, or after a final Newton step if free."""
    n_predictors = trials.slopes.shape[1]
    value, level_gradient, gradient, diagonal, border, corner = np.split(
        sums, np.cumsum([1, 1, n_predictors, 1, n_predictors]), axis=1
    )
    is_fixed = trials.levels == level
    inverse_information = ~is_fixed.any(axis=1, keepdims=True) / diagonal.clip(
        min=1e-100
    )
    step = level_gradient * inverse_information
    contributions = np.zeros(
        (len(sums), sum(trials.sizes) + is_fixed.shape[1] * (2 + n_predictors))
    )
    schur_correction = (
        (border * inverse_information)[:, :, None] * border[:, None]
    ).reshape(len(sums), -1)
    profiled_terms = (
        value + level_gradient * step / 2,
        np.abs(level_gradient) * step**2 / 6,
        gradient - border * step,
        corner - schur_correction,
    )
    np.concatenate(profiled_terms, axis=1, out=contributions[:, : sum(trials.sizes)])
    trial_indices, slots = np.nonzero(is_fixed)
    column_indices = (
        sum(trials.sizes)
        + slots[:, None] * (2 + n_predictors)
        + np.arange(2 + n_predictors)
    )
    contributions[trial_indices[:, None], column_indices] = np.column_stack(
        [level_gradient[trial_indices], diagonal[trial_indices], border[trial_indices]]
    )
    return contributions
