"""Linear models fitted from moments, where the first column is the label and the rest are features."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterdeck.models.moments import Moments

# Features are treated as collinear if their correlation matrix has an eigenvalue below this tolerance.
COLLINEARITY_TOLERANCE = 1e-11
MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearFormula:
    intercept: float
    coefficients: Mapping[str, float]

    def predict(self) -> Column:
        terms = [
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        ]
        return sum(terms, F.lit(0.0)) + self.intercept

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.coefficients.items()]

    def bias(self, moments: Moments) -> float:
        """Return the mean residual (label minus prediction) over the rows summarised by `moments`."""
        return float(self._error_weights(moments) @ moments.mean - self.intercept)

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error over the rows summarised by `moments`."""
        weights = self._error_weights(moments)
        return float(
            np.sqrt(
                max(weights @ moments.covariance @ weights, 0) + self.bias(moments) ** 2
            )
        )

    def _error_weights(self, moments: Moments) -> np.ndarray:
        return np.array(
            [1.0, *(-self.coefficients.get(name, 0.0) for name in moments.columns[1:])]
        )


def _to_original_units(
    moments: Moments, standardised_weights: np.ndarray
) -> LinearFormula:
    slopes = standardised_weights * moments.scale[0] / moments.scale[1:]
    intercept = moments.mean[0] - slopes @ moments.mean[1:]
    return LinearFormula(
        float(intercept), dict(zip(moments.columns[1:], slopes.tolist()))
    )


def has_unique_fit(moments: Moments) -> bool:
    """Return False if any feature is constant or collinear with the others."""
    return bool(
        np.linalg.eigvalsh(moments.correlation[1:, 1:])[0] > COLLINEARITY_TOLERANCE
    )


def least_squares(moments: Moments) -> LinearFormula:
    """Fit ordinary least squares. If the fit is not unique, return one of the solutions with equal fitted values."""
    correlation = moments.correlation
    pseudoinverse = np.linalg.pinv(
        correlation[1:, 1:], rcond=COLLINEARITY_TOLERANCE, hermitian=True
    )
    return _to_original_units(moments, pseudoinverse @ correlation[1:, 0])


def elastic_net(moments: Moments, reg_param: float, l1_ratio: float) -> LinearFormula:
    """Minimise MLlib's standardised elastic net objective to machine precision, with exact zero coefficients.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    feature_corr = moments.correlation[1:, 1:]
    label_corr = moments.correlation[1:, 0]
    l1_penalty = reg_param * l1_ratio / moments.scale[0]
    l2_penalty = reg_param * (1 - l1_ratio) / moments.scale[0]
    weights = np.zeros(len(label_corr))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in range(len(weights)):
            weights[j] = 0.0
            residual_cov = label_corr[j] - feature_corr[j] @ weights
            if abs(residual_cov) > l1_penalty:
                weights[j] = (residual_cov - np.copysign(l1_penalty, residual_cov)) / (
                    1 + l2_penalty
                )
        if np.abs(weights - previous_weights).max() < 1e-14 * max(
            np.abs(weights).max(), 1
        ):
            return _to_original_units(moments, weights)
    raise RuntimeError(f"The elastic net did not converge in {MAX_SWEEPS} sweeps")
