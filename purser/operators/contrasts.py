"""Map the working coefficients of a `Design` to the terms that a model reports."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from purser.operators.design import Design, Information

# A term is part of a linear dependency if its relative magnitude in the null direction exceeds this tolerance.
PARTICIPATION_TOLERANCE = 1e-8


class Term(NamedTuple):
    """The predictor of one reported coefficient: the intercept, a numeric column, or a categorical level."""

    column: str | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        """The display name used in reports."""
        if self.column is None:
            return "intercept"
        return self.column if self.level is None else f"{self.column}={self.level}"


class Contrasts(NamedTuple):
    """Each term expressed as a linear combination of the working coefficients.

    Term i is `factors[i]` times the coefficient at index `places[i]`, plus `loadings[i]` applied to a few `shared`
    linear combinations, such as the baselines. This sparse plus low-rank representation keeps every operation linear
    in the number of terms.
    """

    terms: tuple[Term, ...]
    places: np.ndarray
    factors: np.ndarray
    loadings: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(
        cls, design: Design, terms: Sequence[Term], baselines: Mapping[str, str]
    ) -> "Contrasts":
        """Build contrasts for the intercept followed by `terms`. Each baseline must be a level that has rows."""
        columns = design.columns
        working_terms = [
            *(Term(columns.widest, level) for level in columns.levels),
            *(p[:2] for p in columns.predictors),
        ]
        term_index = {Term(*term): i for i, term in enumerate(working_terms)}
        term_factor = dict.fromkeys(term_index, 1.0) | {
            Term(*p[:2]): 1 / p.scale for p in columns.predictors
        }
        shared = np.zeros((1 + len(baselines), len(working_terms)))
        shared[0, len(columns.levels) :] = [
            -p.centre / p.scale for p in columns.predictors
        ]
        for row, baseline in zip(shared[1:], baselines.items()):
            if baseline in term_index:
                row[term_index[baseline]] = 1
        loadings = [
            [1] * len(shared),
            *([0, *(-(name == term.column) for name in baselines)] for term in terms),
        ]
        terms = (Term(), *terms)
        indices = [term_index.get(term, 0) for term in terms]
        factors = [term_factor.get(term, 0.0) for term in terms]
        return cls(
            terms,
            np.array(indices),
            np.array(factors),
            np.array(loadings, float),
            shared,
        )

    def values(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert working coefficients to the reported coefficient of each term."""
        return self.factors * coefficients[self.places] + self.loadings @ (
            self.shared @ coefficients
        )

    def axis(self, index: int) -> np.ndarray:
        """Return a term's contrast vector, whose dot product with the working coefficients is its coefficient."""
        contrast = self.loadings[index] @ self.shared
        contrast[self.places[index]] += self.factors[index]
        return contrast

    def standard_errors(self, information: Information) -> np.ndarray:
        """Return each term's standard error, or NaN if the information matrix is singular."""
        shared_cov = np.array([information.solve(row) for row in self.shared])
        # Rescale each term by its own factor so that squaring a tiny slope does not underflow.
        scale = np.where(self.factors != 0, self.factors, 1)
        factors = self.factors / scale
        loadings = self.loadings / scale[:, None]
        cross_terms = 2 * factors[:, None] * shared_cov.T[self.places] + loadings @ (
            self.shared @ shared_cov.T
        )
        variances = factors**2 * information.inverse_diagonal()[self.places] + (
            cross_terms * loadings
        ).sum(axis=1)
        return scale * np.sqrt(np.where(variances > 0, variances, np.nan))

    def without_dependent(
        self, null_directions: Sequence[np.ndarray], retained_indices: Sequence[int]
    ) -> "Contrasts":
        """Restrict to the working coefficients at `retained_indices` and drop terms collinear with earlier ones.

        Moving along a null direction leaves the fitted values unchanged, so the model stays equivalent. The last term
        that a direction affects is linearly dependent, and that direction is used to fix the term at zero.
        """
        contrasts, directions = self, [
            self.values(direction) for direction in null_directions
        ]
        scale = np.where(self.factors != 0, self.factors, 1)
        is_independent = np.ones(len(self.terms), bool)
        while directions:
            magnitudes = np.abs(np.array(directions) / scale)[:, 1:]
            magnitudes /= magnitudes.max(axis=1, keepdims=True)
            pivot_index = (
                np.flatnonzero((magnitudes > PARTICIPATION_TOLERANCE).any(axis=0))[-1]
                + 1
            )
            pivot_row = directions.pop(magnitudes[:, pivot_index - 1].argmax())
            pivot_row = pivot_row / pivot_row[pivot_index]
            directions = [row - row[pivot_index] * pivot_row for row in directions]
            shared = np.vstack([contrasts.shared, contrasts.axis(pivot_index)])
            contrasts = contrasts._replace(
                loadings=np.column_stack([contrasts.loadings, -pivot_row]),
                shared=shared,
            )
            is_independent[pivot_index] = False
        is_retained = np.isin(self.places, retained_indices)
        return Contrasts(
            tuple(
                term
                for term, independent in zip(self.terms, is_independent)
                if independent
            ),
            (np.searchsorted(retained_indices, self.places) * is_retained)[
                is_independent
            ],
            (self.factors * is_retained)[is_independent],
            contrasts.loadings[is_independent],
            contrasts.shared[:, retained_indices],
        )
