"""Regression metrics of predictions against labels, in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, r2, explained_variance, mae and rmse.

    r2 = 1 - SSres / SStot; explained_variance = mean((prediction - mean label)^2),
    in squared label units; mae and rmse as usual. The population variances
    come from Spark's numerically stable moment aggregates.
    """
    y, p = F.col(label), F.col(prediction)
    parts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(F.abs(y - p)).alias("sae"),
        F.var_pop(y).alias("var_y"),
        F.avg(y).alias("mean_y"),
        F.var_pop(p).alias("var_p"),
        F.avg(p).alias("mean_p"),
    )
    n = F.col("n").cast("double")
    return parts.select(
        F.col("n"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var_y") * n)).alias("r2"),
        (F.col("var_p") + (F.col("mean_p") - F.col("mean_y")) ** 2).alias("explained_variance"),
        (F.col("sae") / n).alias("mae"),
        F.sqrt(F.col("sse") / n).alias("rmse"),
    )


def fold_rmse(scored: DataFrame, predictions: list[str], label: str = "label") -> list[float | None]:
    """RMSE of several prediction columns over the same rows, in one pass."""
    y = F.col(label)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum((y - F.col(p)) * (y - F.col(p))).alias(p) for p in predictions],
    ).first()
    n = row["n"]
    if not n:
        return [None] * len(predictions)
    return [(row[p] / n) ** 0.5 for p in predictions]
