"""Scoring fare questions as they arrive, with the three saved models.

The models are loaded once before the stream starts and applied to every
batch as stateless transforms; nothing is retrained per batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.ml.scoring import score_services
from farelab.ml.settings import ModelSettings
from farelab.streaming.runner import append_until_caught_up, read_table

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def score_question_stream(
    spark: SparkSession,
    questions_stream: DataFrame,
    models: dict[str, PipelineModel],
    settings: dict[str, ModelSettings],
    features: dict[str, dict],
    root: str,
) -> DataFrame:
    """Score the available questions into `root` and return every scored row.

    All services are scored in one pass over each micro-batch (see
    `farelab.ml.scoring.score_services`); unknown services are marked, not
    dropped.
    """
    table = f"{root}/scored"
    scored = score_services(questions_stream, models, settings, features)
    append_until_caught_up(scored, table, f"{root}/checkpoint")
    return read_table(spark, table, SCORED_SCHEMA)
