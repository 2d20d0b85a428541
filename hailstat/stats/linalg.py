"""Driver-side k-by-k linear algebra on aggregated summaries (never on rows)."""

from __future__ import annotations

import numpy as np


def pinv_with_rank(a: np.ndarray, rtol: float = 1e-10) -> tuple[np.ndarray, int]:
    """Moore-Penrose pseudo-inverse of a symmetric PSD matrix and its numerical rank.

    The matrix is scaled to unit diagonal first, so columns on very different
    scales (dummies next to dollar amounts) do not distort the rank test.
    """
    a = np.asarray(a, dtype=float)
    k = a.shape[0]
    if k == 0:
        return a.copy(), 0
    d = np.sqrt(np.clip(np.diag(a), 0.0, None))
    d[d == 0] = 1.0
    s = a / np.outer(d, d)
    w, v = np.linalg.eigh((s + s.T) / 2.0)
    top = max(w.max(), 0.0)
    keep = w > top * rtol
    rank = int(keep.sum())
    inv_s = (v[:, keep] / w[keep]) @ v[:, keep].T
    return inv_s / np.outer(d, d), rank


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square upper triangular R with R'R = rows'rows, found without forming that product."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def merge_triangles(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """The flattened triangle of the rows behind two flattened triangles."""
    return triangle(np.concatenate([a, b]).reshape(-1, width)).ravel()


def solve_triangle(x: np.ndarray, y: np.ndarray, rtol: float = 1e-11) -> tuple[np.ndarray, np.ndarray, float]:
    """Least squares of y on x: the coefficients, a root of (x'x)'s pseudo-inverse, the residual sum of squares.

    The root has one column for each dimension that x spans.  Columns are
    scaled to length one first, so that their units do not distort the rank.
    """
    size = np.sqrt((x * x).sum(0))
    size[size == 0] = 1.0
    u, w, vt = np.linalg.svd(x / size, full_matrices=False)
    keep = w > max(w.max(initial=0.0), 0.0) * rtol
    root = vt[keep].T / w[keep] / size[:, None]
    beta = root @ (u[:, keep].T @ y)
    rest = y - u[:, keep] @ (u[:, keep].T @ y)
    return beta, root, float(rest @ rest)
