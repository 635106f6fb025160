"""Inverse of the standard normal CDF, vectorized with NumPy.

Rational approximation by P. J. Acklam (relative error below 1.2e-9),
used inside Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import numpy as np

# Coefficients of Acklam's rational approximation (central and tail regions).
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
_P_LOW = 0.02425


def norm_ppf(p: np.ndarray) -> np.ndarray:
    """Quantile function of N(0, 1) for p in (0, 1); NaN stays NaN."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    low = p < _P_LOW
    high = p > 1 - _P_LOW
    mid = ~low & ~high & ~np.isnan(p)
    if mid.any():
        q = p[mid] - 0.5
        r = q * q
        num = (((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q
        den = ((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1
        out[mid] = num / den
    for mask, sign in ((low, 1.0), (high, -1.0)):
        if mask.any():
            pp = p[mask] if sign > 0 else 1 - p[mask]
            q = np.sqrt(-2 * np.log(pp))
            num = ((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]
            den = (((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1
            out[mask] = sign * num / den
    return out
