"""Standard and robust feature scaling.

MLlib's scalers give different results: they use the sample standard deviation and approximate
quartiles, and they zero out a feature whose interquartile range is 0.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.vectors import sql_double, build_vector
from basketlens.operators.common.quantiles import exact_quantiles

# Floating-point sums vary slightly with summation order. Values within this relative tolerance are
# treated as equal; otherwise scaling would amplify the rounding error to whole standard deviations.
RELATIVE_TOLERANCE = 1e-12

_QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class ScalerModel:
    """Fitted scaler that applies ``(x - centre) / spread`` per feature. Zero-spread features are only centred."""

    centres: Sequence[float]
    spreads: Sequence[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the ``vector`` column."""

        def build_scaling_expr(index: int) -> str:
            centre = self.centres[index]
            spread = self.spreads[index]
            centred = f"(vector[{index}] - {sql_double(centre)})"
            if spread == 1:
                return f"if(abs({centred}) <= {sql_double(RELATIVE_TOLERANCE * abs(centre))}, 0D, {centred})"
            return f"{centred} / {sql_double(spread)}"

        return df.withColumn(
            "vector", build_vector(map(build_scaling_expr, range(len(self.centres))))
        )


def fit_standard_scaler(df: DataFrame) -> ScalerModel:
    """Fit a scaler using the mean and population standard deviation. Constant features scale to exactly 0."""
    stats_df = (
        df.selectExpr("posexplode(vector) AS (position, x)")
        .groupBy("position")
        .agg(
            *map(
                expr,
                [
                    "min(x) AS low",
                    "max(x) AS high",
                    "avg(x) AS mean",
                    "stddev_pop(x) AS deviation",
                ],
            )
        )
    )
    params = [
        (
            (stats.low, 1.0)
            if _is_close(stats.low, stats.high)
            else (stats.mean, stats.deviation or 1.0)
        )
        for stats in sorted(stats_df.collect())
    ]
    return ScalerModel(
        [centre for centre, _ in params], [spread for _, spread in params]
    )


def fit_robust_scaler(df: DataFrame, num_features: int) -> ScalerModel:
    """Fit a scaler using the exact median and interquartile range, so outliers do not dominate the scale."""
    features = [expr(f"vector[{index}]") for index in range(num_features)]
    quartiles = [
        [quartile or 0.0 for quartile in values]
        for values in exact_quantiles(df, features, _QUARTILES)
    ]
    return ScalerModel(
        [median for _, median, _ in quartiles],
        [1.0 if _is_close(q1, q3) else q3 - q1 for q1, _, q3 in quartiles],
    )


def standardize(df: DataFrame) -> DataFrame:
    """Fit a standard scaler and apply it to the same DataFrame."""
    return fit_standard_scaler(df).apply(df)


def _is_close(low: float, high: float) -> bool:
    return math.isclose(low, high, rel_tol=RELATIVE_TOLERANCE)
