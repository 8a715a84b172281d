"""Test a ridge regression on each day with a model of all days before it.

A ridge fit needs only sums over its rows: of each feature, of the label, and
of their products. These are added up once per day, so the model of every day
comes from adding sums, and no earlier row is read again for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def daily_sums(rows: DataFrame, size: int) -> DataFrame:
    """The sums of each day, from its rows of day, x (array of `size` features) and y.

    The columns p_i_j are the sums of products of 1, the features and the
    label, in this order; low and high hold the extremes of features and label.
    """
    one_x_y = [F.lit(1.0), *(F.get("x", F.lit(i)) for i in range(size)), F.col("y")]
    pairs = combinations_with_replacement(range(size + 2), 2)
    products = [F.sum(one_x_y[i] * one_x_y[j]).alias(f"p_{i}_{j}") for i, j in pairs]
    low, high = (F.array(*[f(c) for c in one_x_y[1:]]).alias(n) for f, n in ((F.min, "low"), (F.max, "high")))
    return rows.groupBy("day").agg(*products, low, high)


def ridge_of_sums(sums: np.ndarray, varies: np.ndarray, reg_param: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of the ridge fit on standardized features.

    `sums` has the sums of products as a matrix; `varies` says which features,
    and last whether the label, have more than one value. The others get no weight.
    """
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    weights = np.zeros(len(mean) - 1)
    used = np.flatnonzero(varies[:-1])
    if varies[-1] and len(used):
        own = covariance[np.ix_(used, used)]
        penalty = reg_param / np.sqrt(covariance[-1, -1]) * np.diag(np.diag(own))
        weights[used] = np.linalg.solve(own + penalty, covariance[used, -1])
    return float(mean[-1] - mean[:-1] @ weights), weights


def fits_by_day(days: list[Row], size: int, reg_param: float) -> Iterator[tuple]:
    """For each day but the first: the day, the earlier rows, and the intercept and weights fitted on them."""
    total = np.zeros((size + 2, size + 2))
    low, high = np.full(size + 1, np.inf), np.full(size + 1, -np.inf)
    for row in sorted(days, key=lambda r: r["day"]):
        if total[0, 0]:
            intercept, weights = ridge_of_sums(total, high > low, reg_param)
            yield row["day"], int(total[0, 0]), intercept, weights.tolist()
        for i, j in combinations_with_replacement(range(size + 2), 2):
            total[i, j] += row[f"p_{i}_{j}"]
            total[j, i] = total[i, j]
        low, high = np.minimum(low, row["low"]), np.maximum(high, row["high"])


def backtest(rows: DataFrame, size: int, reg_param: float) -> DataFrame:
    """How well each day's labels are predicted from all earlier days.

    `rows` has day, x (array of `size` features) and y, none of them null, and
    is read twice. Returns day, train_rows, test_rows, mae, rmse and bias (the
    mean of prediction - y) for each day but the first.
    """
    days = daily_sums(rows, size).collect()  # one row of sums per day
    schema = "day date, train_rows long, intercept double, weights array<double>"
    fits = rows.sparkSession.createDataFrame(list(fits_by_day(days, size, reg_param)), schema)
    parts = F.zip_with("x", "weights", lambda x, w: x * w)
    gap = F.col("intercept") + F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) - F.col("y")
    return (
        rows.join(F.broadcast(fits), "day")
        .select("day", "train_rows", gap.alias("gap"))
        .groupBy("day", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs("gap")).alias("mae"),
            F.sqrt(F.avg(F.col("gap") * F.col("gap"))).alias("rmse"),
            F.avg("gap").alias("bias"),
        )
    )
