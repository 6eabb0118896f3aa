"""Unpenalised logistic regression with the diagnostics needed for inference.

MLlib's generalised linear model does not detect collinear terms or separation, and it cannot evaluate many
coefficient vectors in one pass, as profile intervals require. The fit therefore uses Newton's method over a `Design`,
with one pass over the table per iteration. Each search is a generator that yields the aggregates it needs next, so
the searches of several models can be batched into shared passes.
"""

import logging
import math
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame

from purser.operators.contrasts import Contrasts, Term
from purser.operators.design import (
    Design,
    FoldSpec,
    Information,
    Likelihood,
    BlockAggregate,
    sum_blocks,
)
from purser.operators.scorecard import SCORECARD_SCHEMA, Scorecard
from purser.workspace import create_local_df

log = logging.getLogger(__name__)

MAX_PASSES = 100

# A column is linearly dependent if the others leave less than this fraction of its sum of squares unexplained.
DEPENDENCE_TOLERANCE = 1e-11

# Relative tolerance for floating-point error in a log likelihood summed over very many rows.
LIKELIHOOD_NOISE = 1e-13

# Step lengths in standard errors: the fit converges on a step below FINAL_STEP. A search that takes more than
# MAX_CREEPING_STEPS steps below CREEPING_STEP without converging is diverging towards a maximum at infinity.
FINAL_STEP = 1e-7
CREEPING_STEP = 1e-4
MAX_CREEPING_STEPS = 3

# Each level is initialised to its empirical log odds, using this pseudocount for an outcome with no rows.
ABSENT_OUTCOME = 1e-12

type Search[T] = Generator[list[BlockAggregate], list[Likelihood], T]


class ConvergenceStatus(Enum):
    """The optimiser's termination reason. Values are used in log messages."""

    CONVERGED = "it converged"
    NO_MAXIMUM = "it has no finite maximum"
    OUT_OF_PASSES = "it ran out of passes, which does not show that it has no maximum"


@dataclass(frozen=True)
class FitResult:
    """The optimiser's final state: working coefficients, their likelihood, and the contrasts that map them to terms."""

    contrasts: Contrasts
    coefficients: np.ndarray
    likelihood: Likelihood


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. `terms` includes linearly dependent terms. `fit` is None if there were no training rows."""

    terms: tuple[Term, ...]
    predictors: tuple[str, ...]
    design: Design
    fit: FitResult | None
    ending: ConvergenceStatus

    @property
    def converged(self) -> bool:
        """Whether a finite maximum was found."""
        return self.ending is ConvergenceStatus.CONVERGED

    def estimates(self) -> dict[Term, tuple[float, float | None]]:
        """Return each fitted term's log-odds coefficient and standard error.

        Without a finite maximum, these come from the last iteration, and huge standard errors mark the diverging terms.
        """
        if self.fit is None:
            return {}
        contrasts = self.fit.contrasts
        std_errors = contrasts.standard_errors(self.fit.likelihood.information).tolist()
        finite_errors = [
            std_error if math.isfinite(std_error) else None for std_error in std_errors
        ]
        return dict(
            zip(
                contrasts.terms,
                zip(contrasts.values(self.fit.coefficients).tolist(), finite_errors),
            )
        )

    def summary(self) -> DataFrame:
        """Return `(term, estimate, std_error, z, n, deviance, converged)`. Dependent terms have null estimates."""
        estimates = self.estimates()
        fit_stats = (
            self.design.n,
            abs(2 * float(self.fit.likelihood.value)) if self.fit else 0.0,
            self.converged,
        )
        rows = []
        for term in self.terms:
            estimate, std_error = estimates.get(term, (None, None))
            rows.append(
                (
                    term.name,
                    estimate,
                    std_error,
                    estimate / std_error if std_error else None,
                    *fit_stats,
                )
            )
        schema = "term string, estimate double, std_error double, z double, n long, deviance double, converged boolean"
        return create_local_df(self.design.blocks.sparkSession, rows, schema)

    def scorecard(self, fills: Mapping[str, float | None] | None = None) -> Scorecard:
        """Export the model as a persistable scorecard. `fills` holds imputation values for numeric predictors."""
        coefficients = {
            term: estimate for term, (estimate, _) in self.estimates().items()
        }
        term_indices = {term: index for index, term in enumerate(self.terms[1:])}
        fills = {
            name: math.nan if fill is None and not self.fit else fill
            for name, fill in (fills or {}).items()
        }
        rows = [("intercept", 0, None, None, None, coefficients.get(Term()), None)]
        for ordinal, name in enumerate(self.predictors, 1):
            if name in self.design.outcomes:
                rows.append(("category", ordinal, name, None, None, None, None))
            for term in (
                Term(name, level) for level in self.design.outcomes.get(name, [None])
            ):
                role, fill = (
                    ("slope", fills.get(name))
                    if term.level is None
                    else ("level", None)
                )
                weight = coefficients.get(term) if term in term_indices else 0.0
                rows.append(
                    (role, ordinal, *term, term_indices.get(term), weight, fill)
                )
        fit_stats = self.design.n, self.converged
        return Scorecard(
            create_local_df(
                self.design.blocks.sparkSession,
                (row + fit_stats for row in rows),
                SCORECARD_SCHEMA,
            )
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add `probability`, the predicted probability of class 1. It is null for missing values or unseen levels."""
        return self.scorecard().score(df, ["probability"])


def fit_logistic_regression(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    baselines: Mapping[str, str | None] | None = None,
    weight: str | None = None,
) -> LogisticModel:
    """Fit a maximum-likelihood model of a 0/1 target on the rows with no missing predictors.

    Predictors named in `baselines` are categorical, with one term per level except the baseline (None selects the
    first level) and no limit on cardinality. All others are numeric. `weight` names a column of frequency
    weights. Linearly dependent terms and convergence failures are logged.
    """
    design = Design.build(
        df, target, *_split_predictors(predictors, baselines or {}), weight
    )
    return _run_batched_searches(
        design.blocks, [_model(design, target, predictors, baselines or {})]
    )[0]


def fit_fold_models(
    folds: FoldSpec,
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    baselines: Mapping[str, str | None],
    fills: Sequence[Mapping[str, float | None]],
) -> list[LogisticModel]:
    """Fit one model per fold, as in `fit_logistic_regression`, with that fold held out.

    The fits share passes, so the slowest determines the total. `fills` holds each model's imputation values for
    numeric predictors.
    """
    designs = Design.without_each(
        folds, df, target, *_split_predictors(predictors, baselines), fills
    )
    return _run_batched_searches(
        designs[0].blocks,
        [_model(design, target, predictors, baselines) for design in designs],
    )


def _split_predictors(
    predictors: Sequence[str], baselines: Mapping
) -> tuple[list[str], list[str]]:
    return [name for name in predictors if name in baselines], [
        name for name in predictors if name not in baselines
    ]


def _run_batched_searches[T](blocks: DataFrame, searches: list[Search[T]]) -> list[T]:
    results = dict.fromkeys(searches)
    responses = dict.fromkeys(searches)
    while True:
        requests = {}
        for search, response in responses.items():
            try:
                requests[search] = search.send(response)
            except StopIteration as stop:
                results[search] = stop.value
        if not requests:
            return list(results.values())
        sums = iter(sum_blocks(blocks, list(chain(*requests.values()))))
        responses = {
            search: list(islice(sums, len(aggregates)))
            for search, aggregates in requests.items()
        }


def _model(
    design: Design,
    target: str,
    predictors: Sequence[str],
    requested: Mapping[str, str | None],
) -> Search[LogisticModel]:
    first_levels = {
        name: next(iter(design.outcomes[name]), None)
        for name in predictors
        if name in requested
    }
    baselines = {
        name: first if requested[name] is None else requested[name]
        for name, first in first_levels.items()
    }
    terms = (Term(), *_build_terms(design, predictors, baselines))
    fit = None
    status = ConvergenceStatus.NO_MAXIMUM
    if design.n:
        design, fit, status = yield from _fit(design, predictors, baselines)

    fitted_terms = set(fit.contrasts.terms if fit else ())
    if dependent_terms := [term.name for term in terms if term not in fitted_terms]:
        log.warning(
            "terms left out because earlier terms determine them: %s",
            ", ".join(dependent_terms),
        )
    if status is not ConvergenceStatus.CONVERGED:
        log.warning(
            "the model of %s did not converge: on its %d rows %s",
            target,
            design.n,
            status.value,
        )
    return LogisticModel(terms, tuple(predictors), design, fit, status)


def _build_terms(
    design: Design, predictors: Sequence[str], baselines: Mapping[str, str | None]
) -> list[Term]:
    return [
        Term(name, level)
        for name in predictors
        for level in design.outcomes.get(name, [None])
        if name not in baselines or level != baselines[name]
    ]


def _fit(
    full_design: Design, predictors: Sequence[str], baselines: Mapping[str, str]
) -> Search[tuple[Design, FitResult, ConvergenceStatus]]:
    """Drop dependent columns and maximise the likelihood. If a baseline has no rows, the last level is dependent."""
    reference_levels = {
        name: max(levels) for name, levels in full_design.outcomes.items()
    }
    reference_levels |= {
        name: level
        for name, level in baselines.items()
        if level in full_design.outcomes[name]
    }
    negatives, positives = np.maximum(
        list(full_design.outcomes[full_design.columns.widest].values()), ABSENT_OUTCOME
    ).T
    initial_coefs = np.concatenate(
        [np.log(positives / negatives), np.zeros(len(full_design.columns.predictors))]
    )
    (*_, gram), initial = yield [
        full_design.balanced_gram(),
        full_design.likelihood_at(initial_coefs),
    ]

    independent = _independent_predictors(gram)
    kept_indices = [*range(len(negatives)), *(len(negatives) + i for i in independent)]
    contrasts = Contrasts.of(
        full_design,
        _build_terms(full_design, predictors, reference_levels),
        reference_levels,
    )
    contrasts = contrasts.without_dependent(
        _null_space_directions(gram, independent, kept_indices), kept_indices
    )
    columns = full_design.columns._replace(
        predictors=tuple(full_design.columns.predictors[i] for i in independent)
    )
    design = replace(full_design, columns=columns)
    initial = Likelihood(
        initial.value,
        initial.gradient[kept_indices],
        initial.information.keeping(independent),
    )
    coefficients, likelihood, status = yield from _maximize_likelihood(
        design, initial_coefs[kept_indices], initial
    )
    # A level with only one outcome has a diverging coefficient. The counts detect this separation at any data size.
    if any(
        0 in counts for levels in design.outcomes.values() for counts in levels.values()
    ):
        status = ConvergenceStatus.NO_MAXIMUM
    return design, FitResult(contrasts, coefficients, likelihood), status


def _independent_predictors(gram: Information) -> list[int]:
    """Return the indices of the predictors that are linearly independent of the levels and earlier predictors."""
    independent, residual = [], gram.within_levels()
    for i in range(len(residual)):
        if residual[i, i] > DEPENDENCE_TOLERANCE * gram.corner[i, i]:
            independent.append(i)
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return independent


def _null_space_directions(
    gram: Information, independent: list[int], kept_indices: list[int]
) -> list[np.ndarray]:
    """Return a null-space vector per dependent predictor, offsetting it against the columns that determine it."""
    directions = []
    reduced_gram = gram.keeping(independent)
    for i in sorted(set(range(len(gram.corner))) - set(independent)):
        direction = np.zeros(len(gram.diagonal) + len(gram.corner))
        direction[kept_indices] = -reduced_gram.solve(
            np.concatenate([gram.border[:, i], gram.corner[independent, i]])
        )
        direction[len(gram.diagonal) + i] = 1
        directions.append(direction)
    return directions


def _maximize_likelihood(
    design: Design, coefficients: np.ndarray, current: Likelihood
) -> Search[tuple[np.ndarray, Likelihood, ConvergenceStatus]]:
    """Maximise the likelihood using Newton's method with a backtracking line search.

    A flat likelihood does not imply convergence: it also flattens when predictors separate the outcomes,
    while every step still changes some log odds by 1 or more. A step that changes all of them by less proves
    that a finite maximum exists.
    """
    max_magnitudes = [predictor.reach for predictor in design.columns.predictors]
    step_size, n_small_steps = 1.0, 0
    for _ in range(MAX_PASSES):
        step = current.information.solve(current.gradient)
        if not np.isfinite(step).all():
            return coefficients, current, ConvergenceStatus.NO_MAXIMUM
        step_norm = current.information.length(step)
        level_steps, predictor_steps = np.split(
            np.abs(step), [len(design.columns.levels)]
        )
        has_maximum = level_steps.max() + predictor_steps @ max_magnitudes < 0.1
        n_small_steps += step_norm < CREEPING_STEP
        if has_maximum and (
            step_norm < FINAL_STEP or n_small_steps > MAX_CREEPING_STEPS
        ):
            return coefficients + step, current, ConvergenceStatus.CONVERGED
        if n_small_steps > MAX_CREEPING_STEPS:
            return coefficients, current, ConvergenceStatus.NO_MAXIMUM
        (trial,) = yield [design.likelihood_at(coefficients + step_size * step)]
        if trial.value >= current.value * (1 + LIKELIHOOD_NOISE):
            coefficients, current, step_size = (
                coefficients + step_size * step,
                trial,
                1.0,
            )
        else:
            step_size *= backtracking_factor(
                trial.value - current.value,
                *(
                    step_size * endpoint.gradient @ step
                    for endpoint in (current, trial)
                ),
            )
    return coefficients, current, ConvergenceStatus.OUT_OF_PASSES


def backtracking_factor(gain: float, start_slope: float, end_slope: float) -> float:
    """Return the fraction of an overshooting step to retry, where the tangents at its endpoints intersect.

    For a parabola this is 0.5. If an extreme value makes the likelihood drop sharply, it is where the drop begins.
    """
    intersection = (
        (gain - end_slope) / (start_slope - end_slope) if start_slope > end_slope else 0
    )
    return intersection if 0 < intersection < 1 else 0.5
