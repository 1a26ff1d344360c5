"""16-bit vector quantization: too lossy for ranking, but accurate enough for pruning against a score threshold."""

import math

import numpy as np

from affinity.functions.measures import float32_tolerance

_QUANTIZATION_SCALE = np.iinfo(np.int16).max
# Upper bound on the error of a projection computed in float32, in multiples of `float32_tolerance`.
_PROJECTION_TOLERANCE_FACTOR = 16


def quantize(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors of norm at most 1 to int16, a quarter of the size of float64."""
    return np.rint(vectors * _QUANTIZATION_SCALE).astype(np.int16)


def dequantize(quantized: np.ndarray) -> np.ndarray:
    return quantized * np.float32(1 / _QUANTIZATION_SCALE)


def quantization_error_bound(vectors: np.ndarray) -> float:
    """Return the maximum distance of a dequantized or float32 vector, or its projection, from the exact one."""
    return math.sqrt(
        vectors.shape[1]
    ) / 2 / _QUANTIZATION_SCALE + _PROJECTION_TOLERANCE_FACTOR * float32_tolerance(
        vectors
    )
