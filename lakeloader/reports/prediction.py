"""Which upcoming sync runs are likely to fail, learned from past runs and their loads.

Runs that have ended are labelled (FAILED, ERROR or TIMEOUT is a failure,
SUCCEEDED is not; other states teach nothing). Runs that wait or are starting are
scored. Features are what is known before a run starts: its job, whether it is
forced to load in full, its hour and weekday, and how the loads of the job's
earlier days went. A run's own loads are never used, since they reveal its outcome.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.functions.time import micros_since_epoch
from lakeloader.plans.watermarks import SUCCEEDED
from lakeloader.reports.runs import FAILED_STATES, distinct_runs

UPCOMING_STATES = ["WAITING", "STARTING"]
CATEGORIES = ["job_name", "hour", "weekday"]
# How many days before a run its job's loads are looked at.
HISTORY_DAYS = 7


def load_history_by_day(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """``job_name, day, n_loads, n_failed``: how the loads of each job went on each day."""
    of_jobs = loads.join(runs.select("run_id", "job_name"), "run_id")
    failed = F.count(F.when(F.col("status") == "failed", True))
    return of_jobs.groupBy("job_name", F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("n_loads"), failed.alias("n_failed"))


def run_features(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per run with its features and, where the run has ended, ``failed`` (0 or 1)."""
    runs = distinct_runs(ledger).select(
        "run_id",
        F.coalesce("job_name", F.lit("")).alias("job_name"),
        "state",
        "started_on",
        F.to_date("started_on").alias("run_day"),
        F.hour("started_on").cast("string").alias("hour"),
        F.dayofweek("started_on").cast("string").alias("weekday"),
        F.coalesce((F.col("full_load_flag") == "Y").cast("double"), F.lit(0.0)).alias("forced"),
        F.when(F.col("state").isin(FAILED_STATES), 1.0).when(F.col("state") == SUCCEEDED, 0.0).alias("failed"),
    )
    # Each day's loads count for the days after it, so the join needs no range condition.
    daily = load_history_by_day(runs, loads).withColumn("run_day", F.explode(F.transform(F.sequence(F.lit(1), F.lit(HISTORY_DAYS)), lambda d: F.date_add("day", d))))
    before = daily.groupBy("job_name", "run_day").agg(F.sum("n_loads").alias("n_loads"), F.sum("n_failed").alias("n_failed"))
    share = F.coalesce(F.col("n_failed") / F.col("n_loads"), F.lit(0.0)).alias("failed_share")
    joined = runs.join(before, ["job_name", "run_day"], "left")
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in CATEGORIES]
    return joined.select("run_id", "state", "started_on", "failed", "forced", share, *filled)


def train_failure_model(past: DataFrame) -> PipelineModel:
    """A logistic regression over the features of labelled runs; categories never seen in training count as their own."""
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_code" for c in CATEGORIES]),
        VectorAssembler(inputCols=[*(f"{c}_code" for c in CATEGORIES), "forced", "failed_share"], outputCol="features"),
        LogisticRegression(labelCol="failed", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(past)


def with_failure_chance(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """The runs with ``p_fail`` from the model's coefficients.

    Column functions apply them, since the fitted regression's own transformer
    cannot be sent to tasks once a session has observed a write.
    """
    regression = model.stages[-1]
    prepared = PipelineModel(model.stages[:-1]).transform(runs)
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients])
    weighted = F.zip_with(vector_to_array("features"), weights, lambda value, weight: value * weight)
    logit = F.aggregate(weighted, F.lit(float(regression.intercept)), lambda total, part: total + part)
    return prepared.withColumn("p_fail", 1 / (1 + F.exp(-logit)))


def failure_risk(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """``run_id, job_name, started_on, state, p_fail`` for every run that waits or is starting."""
    runs = run_features(ledger, loads)
    model = train_failure_model(runs.where(F.col("failed").isNotNull()))
    return with_failure_chance(model, runs.where(F.col("state").isin(UPCOMING_STATES))).select("run_id", "job_name", "started_on", "state", "p_fail")


def held_out_auc(ledger: DataFrame, loads: DataFrame, fraction: float = 0.2) -> float:
    """How well a model trained on the earlier runs ranks the latest ``fraction`` of them: 0.5 is chance, 1 is perfect."""
    past = run_features(ledger, loads).where(F.col("failed").isNotNull()).withColumn("_at", micros_since_epoch("started_on"))
    split_at = past.approxQuantile("_at", [1.0 - fraction], 0.001)[0]
    scored = with_failure_chance(train_failure_model(past.where(F.col("_at") < split_at)), past.where(F.col("_at") >= split_at))
    return BinaryClassificationEvaluator(labelCol="failed", rawPredictionCol="p_fail").evaluate(scored)
