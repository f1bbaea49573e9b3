"""Compute sort keys along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_NUM_AXES = 12
_BITS_PER_AXIS = 5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, using Skilling's transform (2004)."""
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - high_bit)
            axes[0] ^= low_mask * high_bit ^ swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curve:
    """Maps normalized vectors to keys on a shifted Hilbert curve using a low-dimensional random projection."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Curve":
        """Build a random curve, using ``sample`` only to centre and scale the grid so cells are roughly balanced."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        axes = np.linalg.qr(
            rng.normal(size=(sample.shape[1], min(_NUM_AXES, sample.shape[1])))
        )[0]
        scale = max((unit_vectors @ axes).std(axis=0).mean(), 1e-3)
        return cls(
            unit_vectors.mean(axis=0),
            axes / scale,
            rng.uniform(-0.25, 0.25, axes.shape[1]),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        unit_coords = 0.5 + 0.5 * np.tanh(
            0.85
            * (
                (_normalize_vectors(vectors) - self.centre) @ self.projection
                + self.shift
            )
        )
        bits = min(_NUM_AXES * _BITS_PER_AXIS // unit_coords.shape[1], 30)
        return hilbert_keys(
            np.minimum(unit_coords * (1 << bits), (1 << bits) - 1), bits
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
