"""Straight and quadratic least-squares fits between two integer columns, in one pass and exactly.

The cluster adds up powers of the values as whole numbers. The fit and its measures on every split
follow from those few sums; MLlib's ``LinearRegression`` would read the rows again for each summary.
They are solved as fractions, so a perfect fit or a lack of spread is not lost in rounding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.moments import EXACT_DECIMAL_TYPE

_LOW_BITS = 31


def _determinant(matrix: Sequence[Sequence[int]]) -> int:
    if not matrix:
        return 1
    first, *rest = matrix
    minors = ([[*row[:at], *row[at + 1 :]] for row in rest] for at in range(len(first)))
    return sum(
        (-1) ** at * first[at] * _determinant(minor) for at, minor in enumerate(minors)
    )


def two_sided_p_value(t: float, freedom: int) -> float:
    """The chance that Student's t is further from 0 than ``t``.

    With the angle atan(t / sqrt(freedom)) as variable, the density is a power of the cosine, which
    is smooth enough for Gaussian quadrature at any number of degrees of freedom.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)

    def beyond(start: float) -> float:
        width = min(math.pi / 2 - start, 12 / math.sqrt(freedom))
        angles = start + (nodes + 1) * width / 2
        return (
            width * weights @ np.exp((1 - freedom) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return float(beyond(math.atan(abs(t) / math.sqrt(freedom))) / beyond(0))


@dataclass(frozen=True)
class PowerSums:
    """The sums of x to the powers 0 to 4, of y times x to the powers 0 to 2, and of y squared."""

    x: Sequence[int] = (0, 0, 0, 0, 0)
    xy: Sequence[int] = (0, 0, 0)
    yy: int = 0

    @classmethod
    def per_group(
        cls, points: DataFrame, x: str, y: str, by: str
    ) -> dict[object, PowerSums]:
        """The sums for each value of ``by``, a column with few values such as the split."""
        exact_y = F.col(y).cast("bigint")
        per_x = points.groupBy(by, F.col(x).cast("bigint").alias("x")).agg(
            F.count("*").cast(EXACT_DECIMAL_TYPE).alias("n"),
            F.sum(exact_y).cast(EXACT_DECIMAL_TYPE).alias("y"),
            F.sum((exact_y * exact_y).cast(EXACT_DECIMAL_TYPE)).alias("yy"),
        )
        # Fourth powers could outgrow 38 digits, so they are summed in a high and a low part.
        terms = [
            *("n", "n * x", "n * x * x", "n * x * x * x"),
            f"n * x * x * shiftright(x * x, {_LOW_BITS})",
            f"n * x * x * (x * x & {2**_LOW_BITS - 1})",
            *("y", "y * x", "y * x * x", "yy"),
        ]
        totals = per_x.groupBy(by).agg(*(F.sum(F.expr(term)) for term in terms))
        groups = {}
        for group, *sums in totals.collect():
            *powers, high, low, y0, y1, y2, yy = map(int, sums)
            groups[group] = cls((*powers, (high << _LOW_BITS) + low), (y0, y1, y2), yy)
        return groups

    @classmethod
    def of(cls, points: DataFrame, x: str, y: str) -> PowerSums:
        """The sums over all points, which must have no nulls."""
        return cls.per_group(points.withColumn("_all", F.lit(0)), x, y, "_all").get(
            0, cls()
        )

    @property
    def count(self) -> int:
        """The number of points."""
        return self.x[0]

    def polynomial(self, degree: int) -> list[Fraction] | None:
        """The best coefficients, constant first; None with too few different x for that degree."""
        terms = range(degree + 1)
        normal = [self.x[row : row + degree + 1] for row in terms]
        divisor = _determinant(normal)
        if divisor == 0:
            return None
        swapped = (
            [*normal[:at], self.xy[: degree + 1], *normal[at + 1 :]] for at in terms
        )
        return [Fraction(_determinant(matrix), divisor) for matrix in swapped]

    def squared_error(self, coefficients: Sequence[Fraction]) -> Fraction:
        """The sum of the squared residuals under any polynomial, also one fitted elsewhere."""
        terms = list(enumerate(coefficients))
        fitted_squares = sum(a * b * self.x[i + j] for i, a in terms for j, b in terms)
        return self.yy - 2 * sum(a * self.xy[i] for i, a in terms) + fitted_squares

    def quality(
        self, coefficients: Sequence[Fraction] | None
    ) -> dict[str, float | None]:
        """``r2`` and ``rmse`` of a polynomial on these points; None where undefined."""
        if not coefficients or not self.count:
            return {"r2": None, "rmse": None}
        error = self.squared_error(coefficients)
        spread = self.squared_error(self.polynomial(0))
        r2 = float(1 - error / spread) if spread else None
        return {"r2": r2, "rmse": math.sqrt(error / self.count)}

    def line_inference(self) -> list[tuple[float | None, ...]]:
        """Estimate, standard error, t value and p value of the line's intercept and slope."""
        line, freedom = self.polynomial(1), self.count - 2
        if line is None:
            return [(None,) * 4] * 2
        if freedom == 0:
            return [(float(estimate), None, None, None) for estimate in line]
        scale = (
            self.squared_error(line)
            / freedom
            / (self.count * self.x[2] - self.x[1] ** 2)
        )
        rows = []
        for estimate, factor in zip(map(float, line), (self.x[2], self.count)):
            error = math.sqrt(scale * factor)
            t = estimate / error if error else None
            rows.append(
                (
                    estimate,
                    error,
                    t,
                    None if t is None else two_sided_p_value(t, freedom),
                )
            )
        return rows
