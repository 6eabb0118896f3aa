"""Odds ratios of a logistic model with profile-likelihood and Wald confidence intervals.

Refitting the model for every trial value of every bound would take hundreds of passes over the table. The method
of Venzon and Moolgavkar (1988) solves for each bound directly, and all bounds share each pass. In high-cardinality
models, each search tracks only the levels of its own term; see `purser.operators.elimination`.
"""

import logging
import math
from collections.abc import Callable, Iterable
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from purser.functions.distributions import normal_two_sided_p_value
from purser.operators.contrasts import Term
from purser.operators.design import Likelihood, sum_blocks
from purser.operators.elimination import ByLevel, Trial
from purser.operators.logistic import (
    LIKELIHOOD_NOISE,
    LogisticModel,
    backtracking_factor,
)
from purser.workspace import create_local_df

log = logging.getLogger(__name__)

SIDES = {"lower": -1, "upper": 1}
MAX_PASSES = 60

# A search converges on a step shorter than this many standard errors.
FINAL_STEP = 1e-4

# Approximate limit on the number of sums computed per pass by searches that track all levels.
NUMBERS_PER_PASS = 2_000_000

# Identifies a bound by term index and side.
BoundKey = tuple[int, str]

COLUMNS = (
    "odds_ratio",
    "std_error",
    "z",
    "p_value",
    "ci_low",
    "ci_high",
    "wald_low",
    "wald_high",
)


def odds_ratios(
    model: LogisticModel, level: float = 0.95, profile: bool = True
) -> DataFrame:
    """Return `(term, odds_ratio, std_error, z, p_value, ci_low, ci_high, wald_low, wald_high)`.

    `std_error` and `z` stay on the log-odds scale. `ci_low` and `ci_high` are profile-likelihood bounds with no
    fallback: a bound that is not found is logged and left null. All of them are null if `profile` is False.
    """
    critical_value = NormalDist().inv_cdf((1 + level) / 2)
    estimates = model.estimates()
    bounds = profile_likelihood_bounds(model, critical_value) if profile else {}
    rows = []
    for term in model.terms:
        estimate, std_error = estimates.get(term, (None, None))
        z_test, wald_interval = (None, None), (None, None)
        if std_error:
            z_test = estimate / std_error, normal_two_sided_p_value(
                estimate / std_error
            )
            wald_interval = (
                estimate - critical_value * std_error,
                estimate + critical_value * std_error,
            )
        intervals = [*(bounds.get((term, side)) for side in SIDES), *wald_interval]
        rows.append(
            (
                term.name,
                _safe_exp(estimate),
                std_error,
                *z_test,
                *map(_safe_exp, intervals),
            )
        )
    schema = ", ".join(["term string", *(f"{name} double" for name in COLUMNS)])
    return create_local_df(model.design.blocks.sparkSession, rows, schema)


def _safe_exp(log_odds: float | None) -> float | None:
    try:
        return None if log_odds is None else math.exp(log_odds)
    except OverflowError:
        return math.inf


def profile_likelihood_bounds(
    model: LogisticModel, critical_value: float
) -> dict[tuple[Term, str], float]:
    """Return, per term and side, the coefficient at which the profile deviance rises by `critical_value` squared."""
    terms = model.fit.contrasts.terms if model.fit else ()
    keys = [(index, side) for index in range(len(terms)) for side in SIDES]
    bounds = {}
    if model.converged:
        batch_size = max(NUMBERS_PER_PASS // sum(model.design.columns.sum_sizes), 1)
        threshold = model.fit.likelihood.value - critical_value**2 / 2
        if len(keys) > batch_size:
            bounds = _search_bounds_by_level(model, keys, threshold)
        pending_keys = [key for key in keys if key not in bounds]
        for offset in range(0, len(pending_keys), batch_size):
            bounds |= _search_bounds(
                model, pending_keys[offset : offset + batch_size], threshold
            )
    if missing := [
        f"{terms[index].name} ({side})"
        for index, side in keys
        if (index, side) not in bounds
    ]:
        log.warning("profile bounds not found: %s", ", ".join(missing))
    return {(terms[index], side): bound for (index, side), bound in bounds.items()}


def _search_bounds(
    model: LogisticModel, keys: list[BoundKey], threshold: float
) -> dict[BoundKey, float]:
    """Search for the requested bounds using the full coefficient vector."""
    design = model.design
    axis = model.fit.contrasts.axis
    start = (model.fit.coefficients, model.fit.likelihood)
    searches = {
        (index, side): _Walk(SIDES[side] * axis(index), threshold, *start)
        for index, side in keys
    }

    def evaluate(active_keys: list[BoundKey]) -> list[Likelihood]:
        return sum_blocks(
            design.blocks,
            [design.likelihood_at(searches[key].trial) for key in active_keys],
        )

    return _run_batched_bound_searches(searches, evaluate)


def _search_bounds_by_level(
    model: LogisticModel, keys: list[BoundKey], threshold: float
) -> dict[BoundKey, float]:
    """Search for the requested bounds tracking only each term's own levels. Discard results that may be inaccurate."""
    axis = model.fit.contrasts.axis
    n_levels = len(model.design.columns.levels)
    by_level = ByLevel.of(model.design, model.fit.coefficients, model.fit.likelihood)
    term_levels = {
        key: np.flatnonzero(axis(key[0])[:n_levels]).tolist() for key in keys
    }
    searches = {
        (index, side): _Walk(
            SIDES[side] * axis(index)[positions],
            threshold,
            model.fit.coefficients[positions],
            start,
        )
        for (index, side), (positions, start) in zip(
            term_levels, by_level.at_maximum(list(term_levels.values()))
        )
    }
    is_accurate = {}

    def evaluate(active_keys: list[BoundKey]) -> Iterable[Likelihood]:
        likelihoods, accuracy_flags = zip(
            *by_level.likelihoods(
                [Trial(term_levels[key], searches[key].trial) for key in active_keys]
            )
        )
        is_accurate.update(zip(active_keys, accuracy_flags))
        return likelihoods

    return {
        key: bound
        for key, bound in _run_batched_bound_searches(searches, evaluate).items()
        if is_accurate.get(key)
    }


def _run_batched_bound_searches(
    searches: dict[BoundKey, "_Walk"],
    evaluate: Callable[[list[BoundKey]], Iterable[Likelihood]],
) -> dict[BoundKey, float]:
    """Advance all searches by one step per pass over the table, and return the bounds of those that converge."""
    for _ in range(MAX_PASSES):
        active_keys = [key for key, search in searches.items() if search.is_under_way]
        if not active_keys:
            break
        for key, likelihood in zip(active_keys, evaluate(active_keys)):
            searches[key].go_on(likelihood)
    converged = {key: search for key, search in searches.items() if search.has_arrived}
    return {
        key: SIDES[key[1]] * float(search.direction @ search.trial)
        for key, search in converged.items()
    }


class _Walk:
    """Searches for one bound by maximising the coefficients along `direction` with the log likelihood at `floor`."""

    def __init__(
        self,
        direction: np.ndarray,
        floor: float,
        point: np.ndarray,
        likelihood: Likelihood,
    ) -> None:
        self.direction, self.floor = direction, floor
        self._stand_at(point, likelihood)

    @property
    def trial(self) -> np.ndarray:
        """The coefficients to evaluate next, or those at the bound once the search has converged."""
        return self.point + self.step

    def go_on(self, trial_likelihood: Likelihood) -> None:
        """Accept the trial point given its likelihood, or backtrack if the step overshot."""
        lagrange_term = self.pull * (self.direction @ self.step)
        gain = trial_likelihood.value - self.here.value + lagrange_term
        if gain >= self.floor * LIKELIHOOD_NOISE:
            self._stand_at(self.trial, trial_likelihood)
        else:
            slopes = (
                endpoint.gradient @ self.step + lagrange_term
                for endpoint in (self.here, trial_likelihood)
            )
            self.step *= backtracking_factor(gain, *slopes)

    def _stand_at(self, point: np.ndarray, likelihood: Likelihood) -> None:
        """Move to `point` and compute the step to the bound under a quadratic approximation of the log likelihood.

        The step maximises the log likelihood plus `pull`, the Lagrange multiplier, times the distance along
        `direction`.
        """
        newton_step, profile_direction = map(
            likelihood.information.solve, (likelihood.gradient, self.direction)
        )
        deviance_slack = max(
            2 * (likelihood.value - self.floor) + likelihood.gradient @ newton_step, 0
        )
        self.pull = math.sqrt(deviance_slack / abs(self.direction @ profile_direction))
        self.point, self.here, self.step = (
            point,
            likelihood,
            newton_step + self.pull * profile_direction,
        )
        step_norm = likelihood.information.length(self.step)
        self.has_arrived = step_norm < FINAL_STEP + LIKELIHOOD_NOISE * abs(self.floor)
        self.is_under_way = math.isfinite(step_norm) and not self.has_arrived
