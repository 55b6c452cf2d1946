"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding v v^T moves each eigenvalue to a root of the secular equation (Bunch, Nielsen and Sorensen, 1978). Directions
unaffected by the update, and all but one of each group of equal eigenvalues, are deflated first. The new eigenvectors
are built from weights recomputed from the roots (Gu and Eisenstat, 1994), which keeps them orthogonal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps


class Spectrum(NamedTuple):
    """Summary of a set of rows: count, mean, and the scatter matrix's ascending eigenvalues and their eigenvectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(n_features: int) -> Spectrum:
    """Return the spectrum of an empty set of rows."""
    return Spectrum(0, np.zeros(n_features), np.zeros(n_features), np.eye(n_features))


def _secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weight / (pole - root)) = 0 above every pole; return each root's nearest pole and offset from it.

    Each iteration solves a two-pole approximation around the root, falling back to bisection if it leaves the bracket.
    """
    gaps = np.append(np.diff(poles), 4 * weights.sum())
    indices = np.arange(len(poles))
    in_upper_half = (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(
        axis=1
    ) < -1
    origins = poles[indices + in_upper_half]
    other_pole = np.where(in_upper_half, -gaps, gaps)
    shifted_poles = poles - origins[:, None]
    is_below = np.tri(len(poles))
    offsets = other_pole / 2
    low = np.minimum(offsets, 0)
    high = np.maximum(offsets, 0)
    while True:
        inverses = 1 / (shifted_poles - offsets[:, None])
        terms = weights * inverses
        residuals = 1 + terms.sum(axis=1)
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals < 0, high, offsets)
        unconverged = (
            abs(residuals) > _ROUNDING_TOLERANCE * (1 + abs(terms).sum(axis=1))
        ) & (high - low > _ROUNDING_TOLERANCE * abs(offsets))
        if not unconverged.any():
            return origins, offsets
        derivatives = terms * inverses
        delta_lower = np.minimum(other_pole, 0) - offsets
        delta_upper = np.maximum(other_pole, 0) - offsets
        lower_weight = delta_lower**2 * np.vecdot(derivatives, is_below)
        upper_weight = delta_upper**2 * np.vecdot(derivatives, 1 - is_below)
        quadratic = residuals - lower_weight / delta_lower - upper_weight / delta_upper
        linear = quadratic * other_pole + lower_weight + upper_weight
        constant = np.where(in_upper_half, upper_weight, lower_weight) * other_pole
        sqrt_discriminant = np.sqrt(abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidates = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_discriminant),
                (linear - sqrt_discriminant) / (2 * quadratic),
            )
        offsets = np.where(
            unconverged,
            np.where(
                (low < candidates) & (candidates < high), candidates, (low + high) / 2
            ),
            offsets,
        )


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's ascending eigenvalues and their eigenvectors after adding ``outer(update, update)`` to it."""
    squared_norm = update @ update
    scale = max(values[-1], squared_norm)
    if squared_norm <= _ROUNDING_TOLERANCE**2 * scale:
        return values, vectors
    values, vectors, projections = (
        values / scale,
        vectors.copy(),
        update @ vectors / np.sqrt(scale),
    )
    active = np.flatnonzero(
        abs(projections) * np.sqrt(squared_norm / scale) > _ROUNDING_TOLERANCE
    )
    is_tied = np.diff(values[active], append=np.inf) <= _ROUNDING_TOLERANCE
    for index in np.flatnonzero(is_tied):
        pair = active[index : index + 2]
        pair_norm = np.hypot(*projections[pair])
        sine, cosine = projections[pair] / pair_norm
        vectors[:, pair], projections[pair] = vectors[:, pair] @ [
            [cosine, sine],
            [-sine, cosine],
        ], (0, pair_norm)

    if len(active := active[~is_tied]):
        poles = values[active]
        origins, offsets = _secular_roots(poles, projections[active] ** 2)
        distances = origins[:, None] - poles + offsets[:, None]
        weights = np.prod(
            distances / (poles[:, None] - poles + np.eye(len(poles))), axis=0
        )
        basis_change = np.copysign(np.sqrt(weights), projections[active]) / distances
        vectors[:, active] = vectors[:, active] @ (
            basis_change.T / np.linalg.norm(basis_change, axis=1)
        )
        values[active] = origins + offsets
    order = values.argsort()
    return scale * values[order], vectors[:, order]


def _update_spectrum(
    spectrum: Spectrum, count: int, mean: np.ndarray, updates: np.ndarray
) -> Spectrum:
    """Merge in rows with scatter matrix ``updates.T @ updates``; one extra update corrects for the difference in means."""
    total_count = spectrum.count + count
    mean_delta = mean - spectrum.mean
    eigenpairs = spectrum[2:]
    for update in (
        *updates,
        np.sqrt(spectrum.count * count / total_count) * mean_delta,
    ):
        eigenpairs = rank_one_update(*eigenpairs, update)
    return Spectrum(
        total_count, spectrum.mean + mean_delta * (count / total_count), *eigenpairs
    )


def with_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """Add a block of rows to the spectrum, applying one rank-one update per centred row.

    A block with more rows than columns is first reduced to its square R factor by QR decomposition. This preserves
    its scatter matrix and needs fewer updates.
    """
    shifted_rows = rows - rows[0]
    shifted_mean = shifted_rows.mean(axis=0)
    updates = (
        shifted_rows - shifted_mean
        if len(rows) <= rows.shape[1]
        else np.linalg.qr(shifted_rows - shifted_mean, mode="r")
    )
    return _update_spectrum(spectrum, len(rows), rows[0] + shifted_mean, updates)


def combined(first: Spectrum, second: Spectrum) -> Spectrum:
    """Merge two spectra by applying each eigenpair of the one with fewer rows as a rank-one update to the other."""
    smaller, larger = sorted((first, second), key=lambda spectrum: spectrum.count)
    if not smaller.count:
        return larger
    return _update_spectrum(
        larger,
        smaller.count,
        smaller.mean,
        (smaller.vectors * np.sqrt(smaller.values)).T,
    )
