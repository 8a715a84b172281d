"""Scoring fare questions with a saved model.

Rows that cannot be scored are kept and marked instead of failing the job:
`missing_feature` when a feature is null (or NaN), `unseen_category` when a
category value was not among the rows the encoders were fitted on. Such
rows flow through the same plan with placeholder values and get a null
prediction, so scoring stays one pass with no union or second scan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.ml.features import category_labels
from farelab.ml.settings import ModelSettings


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    missing = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    return missing


def score(model: PipelineModel, df: DataFrame, settings: ModelSettings, keep: list[str]) -> DataFrame:
    """Predict with `model` on rows holding the model's feature columns.

    Returns the `keep` columns plus `prediction` and `status`.
    """
    labels = category_labels(model)
    missing = F.lit(False)
    for c in settings.features:
        missing = missing | _is_missing(df, c)
    unseen = F.lit(False)
    for c in settings.categorical:
        unseen = unseen | ~F.col(c).cast("string").isin(*labels[c])
    status = F.when(missing, "missing_feature").when(unseen, "unseen_category").otherwise("ok")
    marked = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    placeholders = [
        F.when(ok, F.col(c)).otherwise(F.lit(0).cast(df.schema[c].dataType)).alias(c)
        for c in settings.numeric
    ] + [
        F.when(ok, F.col(c)).otherwise(F.lit(labels[c][0]).cast(df.schema[c].dataType)).alias(c)
        for c in settings.categorical
    ]
    rest = [c for c in marked.columns if c not in settings.features]
    ready = marked.select(*rest, *placeholders)
    scored = model.transform(ready)
    return scored.select(
        *keep, F.when(ok, F.col("prediction")).alias("prediction"), "status"
    )


def rebind(model: PipelineModel, prefix: str) -> PipelineModel:
    """A copy of `model` that reads and writes `prefix`-ed column names.

    Several models whose inputs share names (name, duration, hour ...) can
    then score one DataFrame side by side without a union of branches.
    """
    stages = []
    for stage in model.stages:
        stage = stage.copy()
        kind = type(stage).__name__
        if kind in ("StringIndexerModel", "OneHotEncoderModel"):
            stage.setInputCols([prefix + c for c in stage.getInputCols()])
            stage.setOutputCols([prefix + c for c in stage.getOutputCols()])
        elif kind == "VectorAssembler":
            stage.setInputCols([prefix + c for c in stage.getInputCols()])
            stage.setOutputCol(prefix + stage.getOutputCol())
        elif kind == "LinearRegressionModel":
            stage.setFeaturesCol(prefix + stage.getFeaturesCol())
            stage.setPredictionCol(prefix + stage.getPredictionCol())
        else:
            raise ValueError(f"unexpected model stage {kind}")
        stages.append(stage)
    return PipelineModel(stages=stages)


def score_services(
    questions: DataFrame,
    models: dict[str, PipelineModel],
    settings: dict[str, ModelSettings],
    features: dict[str, dict[str, Column]],
) -> DataFrame:
    """Score questions of several services in one pass over `questions`.

    `features[service]` maps each model input to a column expression over
    the questions. Rows of other services, and rows that cannot be scored,
    get placeholder inputs and a null prediction. Returns query_id, service,
    prediction and status (`unknown_service` for services without a model).
    """
    out = questions
    status_of = None
    prediction_of = None
    for service, model in models.items():
        s = settings[service]
        p = f"__{service}__"
        labels = category_labels(model)
        mine = F.col("service") == service
        inputs = {c: features[service][c] for c in s.features}
        missing = F.lit(False)
        for c in s.features:
            v = inputs[c]
            missing = missing | v.isNull() | (F.isnan(v.cast("double")) if c in s.numeric else F.lit(False))
        unseen = F.lit(False)
        for c in s.categorical:
            unseen = unseen | ~inputs[c].cast("string").isin(*labels[c])
        status = F.when(missing, "missing_feature").when(unseen, "unseen_category").otherwise("ok")
        out = out.withColumn(p + "status", F.when(mine, status))
        ok = F.col(p + "status") == "ok"
        for c in s.numeric:
            out = out.withColumn(p + c, F.when(ok, inputs[c].cast("double")).otherwise(F.lit(0.0)))
        for c in s.categorical:
            out = out.withColumn(p + c, F.when(ok, inputs[c].cast("string")).otherwise(F.lit(labels[c][0])))
        out = rebind(model, p).transform(out)
        pred = F.when(ok, F.col(p + "prediction"))
        status_of = F.when(mine, F.col(p + "status")) if status_of is None else status_of.when(mine, F.col(p + "status"))
        prediction_of = F.when(mine, pred) if prediction_of is None else prediction_of.when(mine, pred)
    return out.select(
        "query_id",
        "service",
        prediction_of.cast("double").alias("prediction"),
        status_of.otherwise("unknown_service").alias("status"),
    )
