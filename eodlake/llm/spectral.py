"""Eigenvectors of a symmetric matrix by splitting it along its spectrum.

The orthogonal polar factor of ``A - shift`` has the eigenvectors of ``A`` and tells by
sign on which side of the shift each eigenvalue lies.  It gives the projection onto the
eigenvectors above the shift, ``A`` splits into two smaller matrices, and so on down to
single vectors (Nakatsukasa and Higham 2013).  The polar factor comes from the QR-based
dynamically weighted Halley iteration.  Matrices have the size of a vector, never of the data.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
SHIFTS = 12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor ``U`` of ``a = U H``, ``H`` positive semidefinite, for a symmetric ``a``."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value steers the weights.
    try:
        low = max(1.0 / np.linalg.norm(np.linalg.inv(x)), EPS)
    except np.linalg.LinAlgError:
        low = EPS
    low = min(low, 1.0)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        before = x
        if wc > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
            x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        else:
            x = wb / wc * x + (wa - wb / wc) * np.linalg.solve(np.eye(n) + wc * x.T @ x, x.T).T
        x = (x + x.T) / 2
        low = min(low * (wa + wb * low**2) / (1 + wc * low**2), 1.0)
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) <= np.cbrt(EPS):
            break
    return x


def _split(a: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below some shift inside the spectrum of ``a``."""
    n = len(a)
    diagonal = np.sort(np.diag(a))
    spread = np.linalg.norm(a - np.mean(diagonal) * np.eye(n)) / n
    start = np.random.default_rng(n).standard_normal((n, n))
    best = None
    for attempt in range(SHIFTS):
        # A shift too near to an eigenvalue splits badly; then another one is tried beside it.
        shift = diagonal[n // 2] if attempt == 0 else np.mean(diagonal) + (attempt - SHIFTS / 2) / SHIFTS * spread
        shifted = a - shift * np.eye(n)
        above = (polar_factor(shifted) + np.eye(n)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(above @ start[:, :rank])
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        high, low = basis[:, :rank], basis[:, rank:]
        error = float(np.linalg.norm(low.T @ a @ high))
        if best is None or error < best[0]:
            best = error, high, low
        if error <= 10 * n * EPS * size:
            break
    if best is None:
        raise ArithmeticError(f"no shift splits a matrix of {n} rows")
    return best[1], best[2]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``a`` from high to low, and unit eigenvectors as columns; their largest entry is positive."""
    size = float(np.linalg.norm(a))
    found = []
    waiting = [np.eye(len(a))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        if np.linalg.norm(part - np.diag(np.diag(part))) <= len(a) * EPS * size:
            found.append(basis)
        else:
            waiting += [basis @ half for half in _split(part, size)]
    vectors = np.concatenate(found, axis=1)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))]
    return values, vectors * np.where(largest < 0, -1.0, 1.0)
