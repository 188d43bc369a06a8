"""Matrix-free computation of the leading singular values and right singular vectors of a tall matrix X.

Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan, 1965) alternates u = Xv and v = X^T u, reorthogonalising each
new vector against all previous vectors on the same side. The resulting norms form a small bidiagonal matrix whose
singular values converge to those of X.

A left vector has one entry per row of X, so it is stored implicitly as a short coefficient vector w with u = Xw, from
which each task computes its own entries. This is accurate only if X is well conditioned, so X is augmented with a
multiple of the identity, as in damped least squares. Damping shifts every squared singular value by the same amount
and leaves the right singular vectors unchanged.
"""

from collections.abc import Callable

import numpy as np

# Both are relative to the whole matrix: the residual of a converged vector, and the squared value treated as zero.
_CONVERGENCE_TOLERANCE = 1e-14
_ZERO_TOLERANCE = 1e-13
# Vectors from two runs are collinear if orthogonalising one against the other leaves a norm below this.
_COLLINEARITY_TOLERANCE = 1e-5

# Maps coefficient vectors w, one per row, to the squared norm of each u = Xw and to each X^T u.
type Products = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _orthogonalise(
    vector: np.ndarray, basis: np.ndarray, duals: np.ndarray
) -> np.ndarray:
    """Apply Gram-Schmidt twice. `duals @ vector` gives the vector's inner products with the rows of `basis`."""
    for _ in range(2):
        vector = vector - (duals @ vector) @ basis
    return vector


class Bidiagonalisation:
    """A Lanczos run from one start vector.

    `is_settled` is true once the `wanted` leading vectors have converged to within rounding error.
    """

    def __init__(self, start: np.ndarray, wanted: int):
        self.right = (start / np.linalg.norm(start))[None]
        self.combinations = self._images = np.empty((0, len(start)))
        self.next_combination = self.right[0]
        self.is_settled = False
        self._wanted = wanted
        self._diagonal: list[float] = []
        self._above: list[float] = []

    def bidiagonal(self) -> np.ndarray:
        """Return the bidiagonal matrix B that satisfies XV = UB for the vectors computed so far."""
        return np.diag(self._diagonal) + np.diag(
            self._above[: len(self._diagonal) - 1], 1
        )

    def advance(self, squared_norm: float, image: np.ndarray) -> None:
        """Run one Lanczos iteration, given the matrix products for `next_combination`."""
        alpha = np.sqrt(squared_norm)
        self.combinations = np.vstack(
            [self.combinations, self.next_combination / alpha]
        )
        self._images = np.vstack([self._images, image / alpha])
        next_v = _orthogonalise(
            self._images[-1] - alpha * self.right[-1], self.right, self.right
        )
        beta = np.linalg.norm(next_v)
        self._diagonal.append(alpha)
        self._above.append(beta)

        left, values, _ = np.linalg.svd(self.bidiagonal())
        residual = beta * np.abs(left[-1, : self._wanted]).max()
        self.is_settled = residual <= _CONVERGENCE_TOLERANCE * values[0] or len(
            self.right
        ) == len(next_v)
        if not self.is_settled:
            self.right = np.vstack([self.right, next_v / beta])
            recurrence = self.right[-1] - beta * self.combinations[-1]
            self.next_combination = _orthogonalise(
                recurrence, self.combinations, self._images
            )

    def leading_pairs(self) -> list[tuple[float, np.ndarray]]:
        """Return the leading (singular value, right singular vector) pairs of a converged run."""
        _, values, rotation = np.linalg.svd(self.bidiagonal())
        return list(zip(values, rotation[: self._wanted] @ self.right))


def leading_singular_pairs(
    products: Products, dimensions: int, sum_of_squares: float, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `wanted` non-zero singular values in descending order, and their right singular vectors as rows.

    A single run finds only one direction of a repeated singular value, so `wanted` runs with different start vectors
    are batched into the same calls to `products`. At most `dimensions` calls are made. Each vector's sign is chosen
    so that its largest-magnitude entry is positive.
    """
    values = []
    vectors = np.empty((0, dimensions))
    damping = sum_of_squares / max(dimensions, 1)
    starts = np.random.default_rng(0).standard_normal(
        (wanted if damping else 0, dimensions)
    )
    runs = [Bidiagonalisation(start, wanted) for start in starts]
    while active_runs := [run for run in runs if not run.is_settled]:
        coefficients = np.array([run.next_combination for run in active_runs])
        for run, w, squared_norm, image in zip(
            active_runs, coefficients, *products(coefficients)
        ):
            run.advance(squared_norm + damping * w @ w, image + damping * w)

    for damped, vector in sorted(
        (pair for run in runs for pair in run.leading_pairs()),
        key=lambda pair: -pair[0],
    ):
        squared = damped**2 - damping
        ortho = _orthogonalise(vector, vectors, vectors)
        if (
            len(values) < wanted
            and squared > _ZERO_TOLERANCE * sum_of_squares
            and np.linalg.norm(ortho) > _COLLINEARITY_TOLERANCE
        ):
            values.append(np.sqrt(squared))
            vectors = np.vstack(
                [
                    vectors,
                    ortho
                    / np.copysign(np.linalg.norm(ortho), ortho[np.abs(ortho).argmax()]),
                ]
            )
    return np.array(values), vectors
