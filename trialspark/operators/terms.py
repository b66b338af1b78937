"""Terms of a model beyond single features, computed where they are needed and never stored.

A term is an index into the feature array ``x``, a ``Product`` or a ``Curve``. Each gives its values for the
rows of a NumPy matrix (``values``, while fitting) and as a Spark expression (``column``, while scoring).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms travel inside the tasks that fit models; executors don't have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Product:
    """Two features multiplied."""

    a: int
    b: int

    def values(self, x: np.ndarray) -> np.ndarray:
        return x[:, self.a] * x[:, self.b]

    def column(self, x: Column) -> Column:
        return x[self.a] * x[self.b]


@dataclass(frozen=True)
class Curve:
    """What a natural cubic spline with three knots adds to a straight line: with the feature itself, 2 degrees of freedom.

    It is 0 below the first knot and straight again beyond the last.
    """

    feature: int
    low: float
    middle: float
    high: float

    def _weights(self) -> list[tuple[float, float]]:
        """Knots with the factors of their cubes; the factors and their first moment cancel out."""
        width = self.high - self.low
        left, right = (self.middle - self.low) / width, (self.high - self.middle) / width
        return [(self.low, right / width**2), (self.middle, -1 / width**2), (self.high, left / width**2)]

    def values(self, x: np.ndarray) -> np.ndarray:
        return sum(w * np.maximum(x[:, self.feature] - knot, 0.0) ** 3 for knot, w in self._weights())

    def column(self, x: Column) -> Column:
        cubes = [F.lit(w) * F.pow(F.greatest(x[self.feature] - knot, F.lit(0.0)), F.lit(3.0)) for knot, w in self._weights()]
        return cubes[0] + cubes[1] + cubes[2]


Term = int | Product | Curve


def term_values(x: np.ndarray, term: Term) -> np.ndarray:
    return x[:, term] if isinstance(term, int) else term.values(x)


def term_column(x: Column, term: Term) -> Column:
    return x[term] if isinstance(term, int) else term.column(x)


def with_products(features: list[int]) -> list[Term]:
    """The features and the product of every two of them."""
    return [*features, *(Product(a, b) for i, a in enumerate(features) for b in features[i + 1 :])]
