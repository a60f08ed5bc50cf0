"""Eigendecompositions that grow by rank-one updates and can be combined.

A ``Spectrum`` describes the scatter of some vectors around their mean as
eigenvalues and orthonormal eigenvectors.  Adding a vector v changes the scatter
by a multiple of the outer product of (v - mean) with itself.  The new eigenvalues
are the roots of the secular equation 1 + sum(z_j^2 / (d_j - x)) = 0, one between
each two old ones, where z is the change seen in the old eigenvectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(np.float64).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z2 / (d - x)) for ascending, distinct d and positive z2.

    Root i is d[base[i]] + shift[i], with the closer end of its interval as base,
    so that its distance to every d keeps full relative precision.
    """
    n = len(d)
    width = np.append(np.diff(d), z2.sum())
    middle = width / 2
    gaps = d[None, :] - d[:, None]
    at_middle = 1 + (z2 / (gaps - middle[:, None])).sum(axis=1)
    upper = (at_middle < 0) & (np.arange(n) < n - 1)
    base = np.arange(n) + upper
    poles = d[None, :] - d[base][:, None]
    low = np.where(upper, -middle, np.where(at_middle < 0, middle, 0.0))
    high = np.where(upper, 0.0, np.where(at_middle < 0, width, middle))
    left_pole, right_pole = np.where(upper, -width, 0.0), np.where(upper, 0.0, width)
    own = np.arange(n)[None, :] <= np.arange(n)[:, None]
    shift = (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(100):
            distance = poles - shift[:, None]
            terms = z2 / distance
            f = 1 + terms.sum(axis=1)
            slopes = terms / distance
            below, above = np.where(own, slopes, 0).sum(axis=1), np.where(own, 0, slopes).sum(axis=1)
            low, high = np.where(f < 0, shift, low), np.where(f < 0, high, shift)
            # The root of the rational function with the same value and slopes.
            a, b = left_pole - shift, right_pole - shift
            c = f - a * below - b * above
            p = (a + b) * f - a * b * (below + above)
            q = a * b * f
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            new = shift + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            done = np.abs(new - shift) <= 2 * EPS * np.abs(new)
            small = np.abs(f) <= n * EPS * (1 + np.abs(terms).sum(axis=1))
            shift = np.where(small, shift, new)
            if (done | small).all():
                break
    return base, shift


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding the outer product of ``change`` with itself."""
    z = vectors.T @ change
    size = max(np.abs(values).max(), z @ z)
    if not size:
        return values, vectors
    tolerance = 8 * EPS * size
    # Deflation of equal eigenvalues: turn their eigenvectors until one of them takes all of z.
    vectors = vectors.copy()
    borders = np.flatnonzero(np.diff(values) > tolerance) + 1
    for first, last in zip([0, *borders], [*borders, len(values)]):
        if last - first > 1:
            mirror = z[first:last].copy()
            length = np.copysign(np.linalg.norm(mirror), mirror[-1])
            mirror[-1] += length
            norm = mirror @ mirror
            if norm:
                vectors[:, first:last] -= np.outer(vectors[:, first:last] @ mirror, mirror * (2 / norm))
                z[first:last] = 0
                z[last - 1] = -length
    # Deflation of eigenvectors that the change does not touch.
    touched = np.abs(z) * np.sqrt(size) > tolerance
    if not touched.any():
        return values, vectors
    d, part = values[touched], vectors[:, touched]
    base, shift = secular_roots(d, z[touched] ** 2)
    # distance[i, j] = d[j] - root[i]; the change that has exactly these roots
    # gives eigenvectors that are orthogonal to machine precision.
    distance = (d[None, :] - d[base][:, None]) - shift[:, None]
    gaps = d[None, :] - d[:, None]
    np.fill_diagonal(gaps, -1.0)
    exact = np.sqrt(np.abs(np.prod(distance / gaps, axis=0)))
    turned = np.copysign(exact, z[touched]) / distance
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    new_values, new_vectors = values.copy(), vectors
    new_values[touched] = d[base] + shift
    new_vectors[:, touched] = part @ turned.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


@dataclass
class Spectrum:
    """Vectors' number and mean, and the eigenvalues and eigenvectors of their scatter."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def change(self, direction: np.ndarray) -> None:
        """Add the outer product of ``direction`` with itself to the scatter."""
        self.values, self.vectors = rank_one_update(self.values, self.vectors, direction)

    def _move(self, count: int, mean: np.ndarray) -> None:
        """Take in ``count`` vectors that all lie at ``mean``."""
        total = self.count + count
        if self.count:
            self.change((mean - self.mean) * np.sqrt(self.count * count / total))
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total

    def add(self, rows: np.ndarray) -> None:
        """Add vectors, the rows of a matrix.

        More vectors than dimensions are first condensed to as many rows as there
        are dimensions, with the same scatter; each of these is one update.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        if len(rows) > rows.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        for row in centred:
            self.change(row)
        self._move(len(rows), mean)

    def merge(self, other: Spectrum) -> None:
        """Add the vectors of another spectrum, one update per eigenvector."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.change(vector * np.sqrt(value))
        if other.count:
            self._move(other.count, other.mean)
