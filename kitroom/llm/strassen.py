"""Strassen matrix multiplication for int64 tiles, using seven half-size products instead of eight.

The algorithm only adds, subtracts and multiplies, so it is exact for integers. Intermediate sums
may overflow and wrap around, but any entry of the product that fits in 64 bits is still correct.
"""

import numpy as np


def inner_products(left: np.ndarray, right: np.ndarray, base: int = 16) -> np.ndarray:
    """Compute ``left @ right.T``, recursing while all three dimensions exceed ``base``."""
    if min(*left.shape, len(right)) <= max(base, 1):
        return left @ right.T
    (a11, a12), (a21, a22) = _split_quadrants(left)
    (b11, b21), (b12, b22) = _split_quadrants(right)

    m1 = inner_products(a11 + a22, b11 + b22, base)
    m2 = inner_products(a21 + a22, b11, base)
    m3 = inner_products(a11, b12 - b22, base)
    m4 = inner_products(a22, b21 - b11, base)
    m5 = inner_products(a11 + a12, b22, base)
    m6 = inner_products(a21 - a11, b11 + b12, base)
    m7 = inner_products(a12 - a22, b21 + b22, base)

    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: len(left), : len(right)]


def _split_quadrants(tile: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a tile into four quadrants, zero-padding odd dimensions first."""
    if any(dim % 2 for dim in tile.shape):
        tile = np.pad(tile, [(0, dim % 2) for dim in tile.shape])
    mid_row, mid_col = (dim // 2 for dim in tile.shape)
    return [
        (half[:, :mid_col], half[:, mid_col:])
        for half in (tile[:mid_row], tile[mid_row:])
    ]
