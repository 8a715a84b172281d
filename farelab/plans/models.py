"""Fare model jobs: encoding, splits, fits, tuning reports, saved models and scoring."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.ml import settings as cfg
from farelab.ml.backtest import backtest
from farelab.ml.features import category_counts, feature_names, fit_feature_stages, index_counts, vector_column
from farelab.ml.metrics import regression_metrics
from farelab.ml.scoring import score
from farelab.ml.split import uniform_draw
from farelab.ml.training import (
    METRIC_COLUMNS,
    ModelPaths,
    ensure_trained,
    load_model,
    ridge,
)
from farelab.operators import quotes as quote_ops
from farelab.operators.journeys import expected_journeys, travel_rates
from farelab.operators.routes import TAXI_LIKE
from farelab.operators.trips import one_row_per_trip
from farelab.plans.quotes import lyft_training_set, scan_lyft_quotes, scan_uber_quotes, uber_training_set
from farelab.plans.responses import valid_requests
from farelab.plans.trips import saved_taxi_training_set, valid_trips
from farelab.sources.catalog import materialize
from farelab.sources.tables import FARE_QUERIES, read_table
from farelab.sources.workspace import fresh_dir, work_dir

TRAINING_SETS = {
    "taxi": saved_taxi_training_set,
    "uber": uber_training_set,
    "lyft": lyft_training_set,
}

# Single-product models reported beside the pooled ones: (provider, product).
PRODUCT_MODELS = [("uber", "uberX"), ("uber", "UberBLACK"), ("lyft", "Lyft")]

DEFAULT_REG_PARAM = 0.01


def model_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{work_dir(spark, data_dir)}/models/{name}"


def trained_paths(spark: SparkSession, data_dir: str, name: str) -> ModelPaths:
    """Paths of the saved pooled model `name`, training it first when missing."""
    settings = cfg.MODELS[name]
    return ensure_trained(
        spark,
        lambda: TRAINING_SETS[name](spark, data_dir),
        settings,
        model_root(spark, data_dir, name),
    )


def trained_all(spark: SparkSession, data_dir: str, names=("taxi", "uber", "lyft")) -> dict[str, ModelPaths]:
    """Saved pooled models by name; the missing ones are trained concurrently."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        paths = list(pool.map(lambda n: trained_paths(spark, data_dir, n), names))
    return dict(zip(names, paths))


def _train_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    paths = trained_paths(spark, data_dir, name)
    return spark.read.parquet(paths.metrics).select(*METRIC_COLUMNS)


def train_taxi_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and save the taxi model; reuse it when already saved."""
    return _train_job(spark, data_dir, "taxi")


def train_uber_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and save the Uber model; reuse it when already saved."""
    return _train_job(spark, data_dir, "uber")


def train_lyft_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and save the Lyft model; reuse it when already saved."""
    return _train_job(spark, data_dir, "lyft")


def cross_validate_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation score of every grid setting of the three models."""
    return spark.read.parquet(*[p.cv for p in trained_all(spark, data_dir).values()])


def fare_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and named weights of the three saved models."""
    return spark.read.parquet(*[p.weights for p in trained_all(spark, data_dir).values()])


def per_product_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per product (uberX, UberBLACK, Lyft) without the product feature."""

    def train_one(item):
        provider, product = item
        settings = cfg.MODELS[provider].without_categories(f"{provider}_{product}")

        def training():
            rows = TRAINING_SETS[provider](spark, data_dir)
            return rows.where(F.col("name") == product).drop("name")

        root = model_root(spark, data_dir, f"product_{provider}_{product}")
        return ensure_trained(spark, training, settings, root)

    with ThreadPoolExecutor(max_workers=len(PRODUCT_MODELS)) as pool:
        all_paths = list(pool.map(train_one, PRODUCT_MODELS))
    results = None
    for (provider, product), paths in zip(PRODUCT_MODELS, all_paths):
        part = spark.read.parquet(paths.metrics).select(
            F.lit(provider).alias("provider"), F.lit(product).alias("product"), *METRIC_COLUMNS[1:]
        )
        results = part if results is None else results.unionByName(part)
    return results


def question_inputs(service: str) -> dict[str, F.Column]:
    """Each model input of a service as an expression over a fare question, by name."""
    if service == "taxi":
        return {
            "trip_distance": F.col("distance"),
            "duration": F.col("duration").cast("double"),
            "store_and_fwd_flag": F.col("store_and_fwd_flag"),
            "ratecodeid": F.col("ratecodeid").try_cast("int"),
            "start_hour": F.col("hour"),
            "start_minute": F.col("minute"),
            "start_second": F.col("second"),
        }
    names = cfg.MODELS[service].numeric + cfg.MODELS[service].categorical
    return {c: F.col(c) for c in names}


def question_features(questions: DataFrame, service: str) -> DataFrame:
    """A service's fare questions with the model's feature columns, taken by name."""
    q = questions.where(F.col("service") == service)
    return q.select("query_id", *[v.alias(k) for k, v in question_inputs(service).items()])


# Typed fields of a fare question per service, in the order callers list them.
QUESTION_SCHEMAS = {
    "taxi": "query_id bigint, distance double, duration int, store_and_fwd_flag string, "
    "ratecodeid double, hour int, minute int, second int",
    "uber": "query_id bigint, duration int, name string, surge_multiplier float, distance double, "
    "hour int, minute int, second int",
    "lyft": "query_id bigint, name string, duration int, distance double, primetime float, "
    "hour int, minute int, second int",
}


def questions_frame(spark: SparkSession, rows: list[tuple], service: str) -> DataFrame:
    """A few typed fare questions (tuples in the service's field order) as a DataFrame
    ready for `score_questions`; fields are bound by name afterwards."""
    df = spark.createDataFrame(rows, QUESTION_SCHEMAS[service]).withColumn("service", F.lit(service))
    return question_features(df, service)


def _fare_questions(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return question_features(read_table(spark, data_dir, FARE_QUERIES), service)


def score_questions(
    spark: SparkSession, model: PipelineModel, questions: DataFrame, service: str
) -> DataFrame:
    return score(model, questions, cfg.MODELS[service], keep=["query_id"])


def _predict_job(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    paths = trained_paths(spark, data_dir, service)
    model = load_model(spark, paths.model)
    scored = score_questions(spark, model, _fare_questions(spark, data_dir, service), service)
    root = fresh_dir(spark, data_dir, f"predictions-{service}")
    result = materialize(scored, f"{root}/scored")
    result.where(F.col("status") != "ok").write.parquet(f"{root}/quarantine")
    return result.select("query_id", "prediction", "status")


def predict_taxi_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi fare predictions for the taxi fare questions, with a scoring status."""
    return _predict_job(spark, data_dir, "taxi")


def predict_uber_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber fare predictions for the Uber fare questions, with a scoring status."""
    return _predict_job(spark, data_dir, "uber")


def predict_lyft_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyft fare predictions for the Lyft fare questions, with a scoring status."""
    return _predict_job(spark, data_dir, "lyft")


def with_quote_costs(spark: SparkSession, data_dir: str, journeys: DataFrame) -> DataFrame:
    """Add uber_cost and lyft_cost: what the saved models predict for uberX and Lyft, without surge or primetime.

    A journey has `miles`, `seconds` and `started`. Both models score the same
    rows one after the other, so these are read and shuffled once. A journey
    with a null among the three, and a model that has not seen its product,
    give null.
    """
    out = journeys
    trained = trained_all(spark, data_dir, tuple(TAXI_LIKE))
    for service, product in TAXI_LIKE.items():
        asked = out.withColumns(
            {
                "name": F.lit(product),
                "distance": F.col("miles"),
                "duration": F.col("seconds"),
                "surge_multiplier": F.lit(1.0),
                "primetime": F.lit(0),
                "hour": F.hour("started"),
                "minute": F.minute("started"),
                "second": F.second("started"),
            }
        )
        scored = score(load_model(spark, trained[service].model), asked, cfg.MODELS[service], keep=out.columns)
        out = scored.withColumnRenamed("prediction", f"{service}_cost").drop("status")
    return out


def cheapest_service() -> F.Column:
    """Which of taxi_fare, uber_cost and lyft_cost is least; ties go in that order, null and NaN never win."""
    amounts = {s: F.when(~F.isnan(c), F.col(c)) for s, c in (("taxi", "taxi_fare"), ("uber", "uber_cost"), ("lyft", "lyft_cost"))}
    least = F.least(*amounts.values())
    return F.coalesce(*[F.when(amount == least, s) for s, amount in amounts.items()])


def compare_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid trip's fare beside the uberX and Lyft costs predicted for it, and the cheapest."""
    start = F.col("journey_start_time")
    trips = one_row_per_trip(
        valid_trips(spark, data_dir).select(
            "trip_id",
            F.col("fare_amount").alias("taxi_fare"),
            F.col("trip_distance").alias("miles"),
            F.timestamp_diff("SECOND", start, "journey_end_time").alias("seconds"),
            start.alias("started"),
        )
    )
    priced = with_quote_costs(spark, data_dir, trips)
    return priced.select("trip_id", "taxi_fare", "uber_cost", "lyft_cost", cheapest_service().alias("cheapest"))


def estimate_request_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What taxi, uberX and Lyft would cost for each valid request, by the saved models.

    A request has no distance or duration yet, so past trips tell how much
    longer than the straight line people drive, and how fast at that hour.
    """
    past = travel_rates(one_row_per_trip(valid_trips(spark, data_dir)))
    journeys = expected_journeys(valid_requests(spark, data_dir), past)
    asked = journeys.withColumns(
        {
            "trip_distance": F.col("miles"),
            "duration": F.col("seconds"),
            "store_and_fwd_flag": F.lit("N"),
            "ratecodeid": F.lit(1),
            "start_hour": F.hour("started"),
            "start_minute": F.minute("started"),
            "start_second": F.second("started"),
        }
    )
    taxi = load_model(spark, trained_paths(spark, data_dir, "taxi").model)
    priced = score(taxi, asked, cfg.TAXI, keep=journeys.columns).withColumnRenamed("prediction", "taxi_fare")
    priced = with_quote_costs(spark, data_dir, priced.drop("status"))
    return priced.select(
        "request_id",
        F.col("miles").alias("distance"),
        F.col("seconds").alias("duration"),
        "taxi_fare",
        "uber_cost",
        "lyft_cost",
        cheapest_service().alias("cheapest"),
    )


def quote_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between quoted and predicted cost per service and product."""
    out = None
    for service in ("uber", "lyft"):
        model = load_model(spark, trained_paths(spark, data_dir, service).model)
        rows = TRAINING_SETS[service](spark, data_dir)
        scored = score(model, rows, cfg.MODELS[service], keep=["name", "cost"])
        # A product that the model has not seen is counted, without a residual.
        gap = F.when(F.col("status") == "ok", F.col("cost") - F.col("prediction"))
        part = scored.groupBy(F.col("name").alias("product")).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(gap).alias("mean_residual"),
            F.avg(F.abs(gap)).alias("mean_abs_residual"),
        ).select(F.lit(service).alias("provider"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def backtest_quote_models(spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """How well a model of all earlier collection days predicts each day's quotes, for both services.

    Categories are encoded on all days, as for the saved models. The encoded
    rows are written once and read twice, however many days there are.
    """

    def test_service(service: str) -> DataFrame:
        if service == "uber":
            rows = quote_ops.uber_training_set(scan_uber_quotes(spark, data_dir), keep=("currentdate",))
        else:
            rows = quote_ops.lyft_training_set(scan_lyft_quotes(spark, data_dir), keep=("currentdate",))
        features = fit_feature_stages(rows, cfg.MODELS[service])
        encoded = features.transform(rows).select(
            F.to_date("currentdate").alias("day"),
            vector_to_array("features").alias("x"),
            F.col(cfg.MODELS[service].label).cast("double").alias("y"),
        )
        encoded = materialize(encoded, fresh_dir(spark, data_dir, f"backtest-{service}"))
        tested = backtest(encoded, len(feature_names(features)), reg_param)
        return tested.select(F.lit(service).alias("provider"), F.col("day").alias("quote_date"), *tested.columns[1:])

    with ThreadPoolExecutor(max_workers=2) as pool:
        uber, lyft = pool.map(test_service, ("uber", "lyft"))
    return uber.unionByName(lyft)


def _taxi_encoded(spark: SparkSession, data_dir: str):
    rows = saved_taxi_training_set(spark, data_dir)
    features = fit_feature_stages(rows, cfg.TAXI)
    return rows, features


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every categorical value of the three training sets."""
    counts = (
        category_counts(saved_taxi_training_set(spark, data_dir), "taxi", ["store_and_fwd_flag", "ratecodeid"])
        .unionByName(category_counts(uber_training_set(spark, data_dir), "uber", ["name"]))
        .unionByName(category_counts(lyft_training_set(spark, data_dir), "lyft", ["name"]))
    )
    return index_counts(counts)


def _vector_array(df: DataFrame, source: str) -> F.Column:
    col = vector_column(source)
    if col in df.columns:
        return vector_to_array(col)
    return F.array().cast(T.ArrayType(T.DoubleType()))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays of the taxi categorical columns (last category dropped)."""
    rows, features = _taxi_encoded(spark, data_dir)
    encoded = features.transform(rows)
    return encoded.select(
        "trip_id",
        "store_and_fwd_flag",
        _vector_array(encoded, "store_and_fwd_flag").alias("store_and_fwd_flag_vec"),
        "ratecodeid",
        _vector_array(encoded, "ratecodeid").alias("ratecodeid_vec"),
    )


def _assembled_taxi(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    rows, features = _taxi_encoded(spark, data_dir)
    assembled = features.transform(rows).select(
        "trip_id", "features", F.col("fare_amount").alias("label")
    )
    return assembled, features


def assemble_taxi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi feature vector (as an array) and label of every training row."""
    assembled, _ = _assembled_taxi(spark, data_dir)
    return assembled.select("trip_id", vector_to_array("features").alias("features"), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test side of every training unit of the three models."""
    out = None
    for name in ("taxi", "uber", "lyft"):
        s = cfg.MODELS[name]
        units = (
            TRAINING_SETS[name](spark, data_dir)
            .where(F.col(s.unit).isNotNull())
            .select(F.col(s.unit).alias("unit_id"))
            .distinct()
        )
        side = F.when(
            uniform_draw(F.col("unit_id"), s.seed, "split") < s.test_fraction, "test"
        ).otherwise("train")
        part = units.select(F.lit(name).alias("model"), "unit_id", side.alias("side"))
        out = part if out is None else out.unionByName(part)
    return out


def _fit_ridge_model(spark: SparkSession, data_dir: str, reg_param: float):
    assembled, features = _assembled_taxi(spark, data_dir)
    regressor = ridge(reg_param).fit(assembled)
    return assembled, features, regressor


def fit_ridge_taxi(spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """One ridge fit of fare on all taxi training rows at a fixed penalty."""
    _, _, regressor = _fit_ridge_model(spark, data_dir, reg_param)
    rows = [(-1, float(regressor.intercept))] + [
        (i, float(w)) for i, w in enumerate(regressor.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "position int, weight double")


def evaluate_fare_predictions(
    spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """R2, explained variance, MAE and RMSE of the fixed-penalty taxi fit."""
    assembled, _, regressor = _fit_ridge_model(spark, data_dir, reg_param)
    return regression_metrics(regressor.transform(assembled))


def save_and_reload_fare_model(
    spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Save the fixed-penalty taxi model with its encoders, load it back in a new
    session, and score the taxi fare questions with both copies."""
    _, features, regressor = _fit_ridge_model(spark, data_dir, reg_param)
    fitted = PipelineModel(stages=list(features.stages) + [regressor])
    path = fresh_dir(spark, data_dir, "saved-taxi-model")
    fitted.write().save(path)
    other = spark.newSession()
    reloaded = load_model(other, path)
    questions = _fare_questions(spark, data_dir, "taxi")
    first = score_questions(spark, fitted, questions, "taxi").select("query_id", "prediction")
    second = score_questions(spark, reloaded, questions, "taxi").select(
        "query_id", F.col("prediction").alias("reloaded_prediction")
    )
    return first.join(second, "query_id")
