"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

The matrix itself is never formed. In the current eigenbasis an update is a diagonal matrix plus an
outer product, whose eigenvalues are the roots of a secular equation (Bunch, Nielsen and Sorensen,
1978). Eigenvectors are computed following Gu and Eisenstat (1994), which keeps them orthogonal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# The solver almost always converges in five iterations. This limit suffices even for pure bisection.
_MAX_STEPS = 200


class Spectrum(NamedTuple):
    """The row count and mean of a dataset, with the eigenvalues (ascending) and eigenvectors of its
    centered scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    @classmethod
    def of(cls, blocks: Iterable[np.ndarray]) -> Spectrum | None:
        """Compute the spectrum of all rows, one block at a time. Return None for no blocks.

        Replacing the rows with their triangular QR factor preserves the scatter matrix and needs
        one update per dimension instead of one per row. A leading column of ones centers the data:
        the factor's first row then encodes the mean, and the remaining rows the centered scatter.
        """
        count, origin, r_factor = 0, None, None
        for block in blocks:
            if origin is None:
                origin = block[0].copy()
                r_factor = np.zeros((0, block.shape[1] + 1))
            augmented = np.column_stack([np.ones(len(block)), block - origin])
            r_factor = np.linalg.qr(np.vstack([r_factor, augmented]), mode="r")
            count += len(block)
        if not count:
            return None
        mean = origin + r_factor[0, 1:] / r_factor[0, 0]
        return cls.empty(len(mean))._joined(count, mean, r_factor[1:, 1:])

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the combined spectrum, using one rank-one update per eigenpair of ``other``."""
        return self._joined(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _joined(self, count: int, mean: np.ndarray, factors: np.ndarray) -> Spectrum:
        """Apply a rank-one update per factor, plus one for the scatter between the two means."""
        total = self.count + count
        mean_diff = mean - self.mean
        values, vectors = self.values, self.vectors
        for factor in (*factors, math.sqrt(self.count * count / total) * mean_diff):
            values, vectors = rank_one_update(values, vectors, factor)
        return Spectrum(total, self.mean + count / total * mean_diff, values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, factor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a positive semidefinite matrix plus ``factor``'s outer product."""
    if not factor.any():
        return values, vectors
    scale = values[-1] + factor @ factor
    poles = values / scale
    z = factor @ vectors / math.sqrt(scale)
    vectors = vectors.copy()
    active = _deflate(poles, z, vectors)
    if active.size:
        roots, deltas = _solve_secular_equation(poles[active], z[active] ** 2)
        vectors[:, active] = vectors[:, active] @ _compute_eigenvectors(
            poles[active], z[active], deltas
        )
        poles[active] = roots
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, vectors[:, order]


def _deflate(poles: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Deflate the problem and return the indices of the eigenpairs that still need updating.

    ``z`` is the update vector in the current eigenbasis. Eigenpairs with a negligible ``z``
    component are deflated, as are all but one of each set of equal eigenvalues: in-place Givens
    rotations of their eigenvectors zero out all but one of their ``z`` components.
    """
    tolerance = 8 * _EPSILON
    nonzero = np.flatnonzero(np.abs(z) > tolerance)
    ties = np.flatnonzero(np.diff(poles[nonzero]) <= tolerance)
    for tie in ties:
        pair = nonzero[tie : tie + 2]
        norm = math.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
        z[pair] = 0, norm
    return np.delete(nonzero, ties)


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(weights / (poles - x))``, and the rows ``poles - roots[i]``.

    Root ``i`` lies between poles ``i`` and ``i + 1``. It is computed as an offset from the nearer
    pole, so that even tiny differences keep full precision. Each iteration solves a rational
    approximation with just those two poles, falling back to bisection if that leaves the bracket.
    """
    indices = np.arange(len(poles))
    left_mask = np.tri(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_right_pole = np.append(midpoint_values[:-1] < 0, False)
    origins = poles[indices + use_right_pole]
    shifted = poles - origins[:, None]
    left = np.where(use_right_pole, -widths, 0)
    right = left + widths
    low = left / 2
    high = right / 2
    offsets = (left + right) / 2

    for _ in range(_MAX_STEPS):
        deltas = shifted - offsets[:, None]
        terms = weights / deltas
        residuals = 1 + terms.sum(axis=1)
        unconverged = np.abs(residuals) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals > 0, offsets, high)
        derivatives = terms / deltas
        left_term = (left - offsets) * (derivatives * left_mask).sum(axis=1)
        right_term = (right - offsets) * (derivatives * (1 - left_mask)).sum(axis=1)
        left_weight = left_term * (left - offsets)
        right_weight = right_term * (right - offsets)
        constant = residuals - left_term - right_term
        linear_coeff = constant * (left + right) + left_weight + right_weight
        candidates = _stable_quadratic_root(
            constant, linear_coeff, left_weight * right + right_weight * left
        )
        next_offsets = np.where(
            (low < candidates) & (candidates < high), candidates, (low + high) / 2
        )
        offsets = np.where(unconverged, next_offsets, offsets)
    return origins + offsets, shifted - offsets[:, None]


def _stable_quadratic_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``(b - sqrt(b * b - 4ac)) / 2a`` in a form that avoids catastrophic cancellation."""
    sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            b > 0, 2 * c / (b + sqrt_discriminant), (b - sqrt_discriminant) / (2 * a)
        )


def _compute_eigenvectors(
    poles: np.ndarray, z: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors from the update vector whose exact eigenvalues are the computed roots."""
    pole_diffs = poles - poles[:, None] + np.eye(len(poles))
    z_hat = np.copysign(np.sqrt(np.abs((deltas / pole_diffs).prod(axis=0))), z)
    vectors = (z_hat / deltas).T
    return vectors / np.linalg.norm(vectors, axis=0)
