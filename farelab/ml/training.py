"""Train, tune, evaluate and save a fare model.

Flow for one model:

1. Every training row gets a seeded side (train/test) and a fold, by hash
   of its unit key; the assignment is written out, and everything after
   reads that written table, which also cuts the lineage.
2. The encoders are fitted on the whole training set, so rare categories
   of the test part are known.
3. A 5-fold search over maxIter x regParam picks the lowest mean RMSE on
   held-out folds; the winner is refitted on the whole training part and
   evaluated on the test part.
4. Settings, scores, weights and metrics are written; the model (encoders,
   feature order and regressor) is saved as one PipelineModel, and a
   `_READY` marker written last tells a finished run from an interrupted one.

The regressor is ridge least squares solved by Spark's normal-equation
solver (L2 only, intercept, standardization). That solver is exact and
takes no iterations, so every maxIter of the grid yields the same model:
each regParam is fitted once per fold and its score is reported for every
maxIter. All models of a fold are scored in a single pass over that fold.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.ml.features import feature_names, fit_feature_stages
from farelab.ml.metrics import fold_rmse, regression_metrics
from farelab.ml.settings import ModelSettings
from farelab.ml.split import assign_split
from farelab.sources.workspace import glob_paths, run_id, touch

log = logging.getLogger(__name__)

CV_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("mean_rmse", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)

WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

METRIC_COLUMNS = [
    "model",
    "reg_param",
    "max_iter",
    "train_rows",
    "test_rows",
    "r2",
    "explained_variance",
    "mae",
    "rmse",
]


@dataclass(frozen=True)
class ModelPaths:
    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def assignment(self) -> str:
        return f"{self.root}/assignment"

    @property
    def cv(self) -> str:
        return f"{self.root}/cv"

    @property
    def weights(self) -> str:
        return f"{self.root}/weights"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def ready(self) -> str:
        return f"{self.root}/_READY"


def ridge(reg_param: float, max_iter: int = 100) -> LinearRegression:
    """Least squares with an L2 penalty, intercept and standardized features."""
    return LinearRegression(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        solver="normal",
    )


def pick_best(settings: ModelSettings, scores: dict[float, float | None]) -> tuple[float, int]:
    """Lowest mean RMSE; ties go to the smaller maxIter, then the earlier regParam."""
    best = None
    for max_iter in sorted(settings.max_iters):
        for order, reg in enumerate(settings.reg_params):
            score = scores.get(reg)
            if score is None:
                continue
            key = (score, max_iter, order)
            if best is None or key < best[0]:
                best = (key, reg, max_iter)
    if best is None:
        raise ValueError(f"model {settings.name}: no fold had rows to score")
    return best[1], best[2]


def weight_rows(name: str, model: PipelineModel) -> list[tuple]:
    lr = model.stages[-1]
    names = feature_names(model)
    rows = [(name, -1, "(intercept)", float(lr.intercept))]
    rows += [(name, i, names[i], float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    return rows


def train_fare_model(
    spark: SparkSession,
    training: DataFrame,
    settings: ModelSettings,
    root: str,
    parallelism: int = 5,
) -> DataFrame:
    """Train one model into folder `root` and return its one-row metrics.

    The folds of the search are scored concurrently (`parallelism` threads
    submitting Spark jobs), as CrossValidator does with its own setting.
    """
    paths = ModelPaths(root)
    label = settings.label
    rows_in = training.select(settings.unit, *settings.features, label)
    assign_split(
        rows_in, settings.unit, settings.test_fraction, settings.seed, settings.folds
    ).write.parquet(paths.assignment)
    rows = spark.read.parquet(paths.assignment)

    features = fit_feature_stages(rows, settings)
    assembled = (
        features.transform(rows)
        .select("side", "fold", "features", F.col(label).cast("double").alias("label"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train = assembled.where(F.col("side") == "train")
        test = assembled.where(F.col("side") == "test")

        sizes = {(r["side"], r["fold"]): r["count"] for r in assembled.groupBy("side", "fold").count().collect()}
        by_side = {
            side: sum(n for (s, _), n in sizes.items() if s == side) for side in ("train", "test")
        }
        usable = [
            k
            for k in range(settings.folds)
            if 0 < sizes.get(("train", k), 0) < by_side["train"]
        ]

        if empty := sorted(set(range(settings.folds)) - set(usable)):
            log.warning("Model %s: folds %s have no rows, so the mean error is over the other folds.", settings.name, empty)

        def score_fold(k: int) -> list[float | None]:
            fit_part = train.where(F.col("fold") != k)
            scored = train.where(F.col("fold") == k)
            columns = []
            for i, reg in enumerate(settings.reg_params):
                scored = ridge(reg).fit(fit_part).setPredictionCol(f"p{i}").transform(scored)
                columns.append(f"p{i}")
            return fold_rmse(scored, columns)

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(usable) or 1))) as pool:
            fold_scores = list(pool.map(score_fold, usable))

        per_fold: dict[float, list[float]] = {r: [] for r in settings.reg_params}
        for scores in fold_scores:
            for reg, rmse in zip(settings.reg_params, scores):
                if rmse is not None:
                    per_fold[reg].append(rmse)

        means = {r: (sum(v) / len(v) if v else None) for r, v in per_fold.items()}
        best_reg, best_iter = pick_best(settings, means)
        cv_rows = [
            (settings.name, float(reg), int(mi), means[reg], reg == best_reg and mi == best_iter)
            for mi in settings.max_iters
            for reg in settings.reg_params
        ]

        regressor = ridge(best_reg, best_iter).fit(train)
        model = PipelineModel(stages=list(features.stages) + [regressor])
        metrics = regression_metrics(regressor.transform(test)).first()
    finally:
        assembled.unpersist()

    spark.createDataFrame(cv_rows, CV_SCHEMA).coalesce(1).write.parquet(paths.cv)
    spark.createDataFrame(weight_rows(settings.name, model), WEIGHT_SCHEMA).coalesce(1).write.parquet(
        paths.weights
    )
    metric_row = [
        (
            settings.name,
            float(best_reg),
            int(best_iter),
            int(by_side.get("train", 0)),
            int(by_side.get("test", 0)),
            metrics["r2"],
            metrics["explained_variance"],
            metrics["mae"],
            metrics["rmse"],
        )
    ]
    metric_schema = (
        "model string, reg_param double, max_iter int, train_rows bigint, test_rows bigint, "
        "r2 double, explained_variance double, mae double, rmse double"
    )
    spark.createDataFrame(metric_row, metric_schema).coalesce(1).write.parquet(paths.metrics)
    model.write().save(paths.model)
    touch(spark, paths.ready)
    return spark.read.parquet(paths.metrics)


def finished_attempt(spark: SparkSession, root: str) -> ModelPaths | None:
    """The earliest training attempt under `root` that finished, if any."""
    done = glob_paths(spark, f"{root}/attempt-*/_READY")
    return ModelPaths(done[0].rsplit("/", 1)[0]) if done else None


def ensure_trained(
    spark: SparkSession, training_fn, settings: ModelSettings, root: str
) -> ModelPaths:
    """The saved model under `root`, training it first only when none finished.

    Each training run writes a new attempt folder and marks it `_READY` last;
    an interrupted attempt is never read and never deleted. When two runs
    race, both end up using the earliest finished attempt.
    """
    found = finished_attempt(spark, root)
    if found is None:
        train_fare_model(spark, training_fn(), settings, f"{root}/attempt-{run_id()}")
        found = finished_attempt(spark, root)
    return found


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model; a missing or damaged model raises."""
    return PipelineModel.read().session(spark).load(path)
