"""Feature encoding: category indices, one-hot blocks and the assembled vector.

Categories are indexed most frequent first, ties alphabetical, and one-hot
encoded with the last index dropped. A column with a single category has no
indicator at all (k - 1 = 0), so it is left out of the assembled vector
rather than failing the encoder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farelab.ml.settings import ModelSettings


def index_column(c: str) -> str:
    return f"{c}_index"


def vector_column(c: str) -> str:
    return f"{c}_vec"


def fit_feature_stages(df: DataFrame, settings: ModelSettings) -> PipelineModel:
    """Fit the encoders on `df` and return indexer, encoder and assembler stages."""
    stages = []
    encoded = []
    cats = list(settings.categorical)
    if cats:
        indexer = StringIndexer(
            inputCols=cats,
            outputCols=[index_column(c) for c in cats],
            stringOrderType="frequencyDesc",
            handleInvalid="error",
        ).fit(df)
        stages.append(indexer)
        multi = [c for c, labels in zip(cats, indexer.labelsArray) if len(labels) > 1]
        if multi:
            encoder = OneHotEncoder(
                inputCols=[index_column(c) for c in multi],
                outputCols=[vector_column(c) for c in multi],
                dropLast=True,
            ).fit(indexer.transform(df))
            stages.append(encoder)
            encoded = [vector_column(c) for c in multi]
    assembler = VectorAssembler(
        inputCols=list(settings.numeric) + encoded, outputCol="features", handleInvalid="error"
    )
    stages.append(assembler)
    return PipelineModel(stages=stages)


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Known values of each categorical input, in index order."""
    for stage in model.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            return dict(zip(stage.getInputCols(), stage.labelsArray))
    return {}


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled features: numeric names, then `column=value` indicators."""
    labels = category_labels(model)
    names = []
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            for col in stage.getInputCols():
                if col.endswith("_vec") and col[: -len("_vec")] in labels:
                    source = col[: -len("_vec")]
                    names += [f"{source}={v}" for v in labels[source][:-1]]
                else:
                    names.append(col)
    return names


def category_counts(df: DataFrame, model_name: str, columns: list[str]) -> DataFrame:
    """Rows per category value (model, column_name, value, n), by grouped aggregation."""
    counts = None
    for c in columns:
        part = (
            df.groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("value").isNotNull())
            .select(F.lit(model_name).alias("model"), F.lit(c).alias("column_name"), "value", "n")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def index_counts(counts: DataFrame) -> DataFrame:
    """Number the values of each (model, column) by count descending, then value.

    The ranking runs over the per-value counts only, whose size is the
    number of distinct values, partitioned by model and column.
    """
    w = Window.partitionBy("model", "column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_index_table(df: DataFrame, model_name: str, columns: list[str]) -> DataFrame:
    """Frequency index of each category value, as the encoders assign it."""
    return index_counts(category_counts(df, model_name, columns))
