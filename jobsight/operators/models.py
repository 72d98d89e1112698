"""Learning from run history: failure risk, diagnostics clusters, forecasts.

All three are built from Spark ML stages and grouped aggregations, so
feature extraction, training and scoring stay distributed.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.reports import SUCCEEDED
from jobsight.operators.logs import run_durations
from jobsight.operators.reports import latest_fetches
from jobsight.operators.runs import distinct_runs
from jobsight.session import MICROS_PER_HOUR, reliable_checkpoint, utc_date

# ---------------------------------------------------------------- failure risk

CATEGORICAL = ["project", "submit_user", "flow_id"]
PRIOR_WEIGHT = 5.0


def submission_features(runs: DataFrame, projects: DataFrame) -> DataFrame:
    """What is known about a run when it is submitted."""
    sla = projects.select("project_id", F.col("sla_minutes").cast("double").alias("sla_minutes"))
    ts = F.col("submitted_at")
    return runs.join(sla, "project_id", "left").select(
        "run_id",
        "project_id",
        "job_id",
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in CATEGORICAL],
        "submitted_at",
        F.coalesce(F.col("attempt"), F.lit(0)).cast("double").alias("attempt"),
        (F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) % 24).cast("double").alias("hour"),
        F.dayofweek(utc_date(ts)).cast("double").alias("dow"),
        F.when(F.col("tags").isNull(), 0).otherwise(F.size("tags")).cast("double").alias("n_tags"),
        F.coalesce(F.col("sla_minutes"), F.lit(-1.0)).alias("sla_minutes"),
    )


def failure_risk(
    job_runs: DataFrame, projects: DataFrame, verdicts: DataFrame, train_fraction: float = 0.75, seed: int = 7
) -> DataFrame:
    """Fit on earlier ended Spark runs, score later ones with a failure probability.

    Runs are split by submission time: the earliest ``train_fraction`` of
    the window trains a logistic regression on one-hot project, user and
    flow plus attempt, hour, weekday, tag count, SLA and the job's
    smoothed failure rate in the training period (leave-one-out for
    training rows, so a run never sees its own label). Every later Spark
    run is scored, whether it has ended or not.

    Returns ``run_id, submitted_at, project, job_id, p_fail, label,
    in_training`` where ``label`` is 1.0 for FAILURE, 0.0 for SUCCESS and
    null while pending.
    """
    runs = distinct_runs(job_runs).where(F.col("job_type") == "spark")
    feats = submission_features(runs, projects)
    labelled = feats.join(verdicts.select("run_id", "verdict"), "run_id", "left").withColumn(
        "label",
        F.when(F.col("verdict") == "FAILURE", 1.0).when(F.col("verdict") == "SUCCESS", 0.0),
    )
    # Fitting makes many passes over the labelled runs; materialise them
    # once in the shared checkpoint folder so no pass re-derives verdicts
    # from the raw logs.
    labelled = reliable_checkpoint(labelled)
    # Two scalars (the time split and the base failure rate) come back to
    # the driver as single aggregate values; everything else stays in Spark.
    lo, hi = labelled.agg(F.min(F.unix_micros("submitted_at")), F.max(F.unix_micros("submitted_at"))).first()
    split_us = int(lo + (hi - lo) * train_fraction) if lo is not None else 0
    labelled = labelled.withColumn("in_training", F.unix_micros("submitted_at") < F.lit(split_us))

    train = labelled.where(F.col("in_training") & F.col("label").isNotNull())
    base_rate = train.agg(F.avg("label")).first()[0]
    base_rate = 0.5 if base_rate is None else float(base_rate)
    job_stats = train.groupBy("project_id", "job_id").agg(F.sum("label").alias("fails"), F.count(F.lit(1)).alias("n"))
    scored_in = (
        labelled.join(job_stats, ["project_id", "job_id"], "left")
        .withColumn("p", F.lit(base_rate))
        .withColumn("fails", F.coalesce("fails", F.lit(0.0)))
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("double"))
    )
    own = F.when(F.col("in_training") & F.col("label").isNotNull(), F.col("label")).otherwise(0.0)
    own_n = F.when(F.col("in_training") & F.col("label").isNotNull(), 1.0).otherwise(0.0)
    scored_in = scored_in.withColumn(
        "job_fail_rate",
        (F.col("fails") - own + PRIOR_WEIGHT * F.col("p")) / (F.col("n") - own_n + PRIOR_WEIGHT),
    )

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["attempt", "hour", "dow", "n_tags", "sla_minutes", "job_fail_rate"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(
        scored_in.where(F.col("in_training") & F.col("label").isNotNull())
    )
    scored = model.transform(scored_in)
    return scored.select(
        "run_id",
        "submitted_at",
        "project",
        "job_id",
        vector_to_array("probability")[1].alias("p_fail"),
        "label",
        "in_training",
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_fail`` on labelled runs after the split."""
    held = scored.where(~F.col("in_training") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(held)


# ------------------------------------------------------------ diagnostics text

DEFAULT_CLUSTERS = 8


def failing_diagnostics(raw_reports: DataFrame) -> DataFrame:
    """Current readable reports that did not succeed and say why."""
    latest = latest_fetches(raw_reports).where(~F.col("malformed"))
    return latest.select(
        "app_id",
        F.col("report.finalAppStatus").alias("final_status"),
        F.col("report.diagnosticsInfo").alias("diagnostics"),
    ).where(
        F.coalesce(F.col("final_status") != SUCCEEDED, F.lit(True))
        & (F.length(F.trim(F.coalesce(F.col("diagnostics"), F.lit("")))) > 0)
    )


def diagnostics_clusters(raw_reports: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 11) -> DataFrame:
    """Group failure diagnostics into ``k`` clusters of similar wording.

    Text is lower-cased, ids and numbers are masked, then hashed term
    frequencies weighted by IDF and L2-normalised feed k-means (cosine
    geometry). Each application gets its cluster; each cluster is labelled
    by its most frequent first line so a reader sees the cause.

    Returns ``app_id, final_status, cluster, cluster_size, cluster_label,
    diagnostics``.
    """
    docs = failing_diagnostics(raw_reports)
    masked = F.regexp_replace(
        F.regexp_replace(F.lower(F.col("diagnostics")), r"application_\d+_\d+", " appid "), r"\d+", " num "
    )
    docs = docs.withColumn("text", masked)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}_]+"),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    )
    clustered = pipeline.fit(docs).transform(docs)
    first_line = F.trim(F.regexp_replace(F.split(F.col("diagnostics"), "\n", 2).getItem(0), r"\d+", "#"))
    labels = (
        clustered.groupBy("cluster", first_line.alias("line"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cluster")
        .agg(F.sum("n").alias("cluster_size"), F.max(F.struct("n", F.col("line"))).alias("top"))
        .select("cluster", "cluster_size", F.col("top.line").alias("cluster_label"))
    )
    # One row per cluster, so k at most.
    return clustered.join(F.broadcast(labels), "cluster").select(
        "app_id", "final_status", "cluster", "cluster_size", "cluster_label", "diagnostics"
    )


# -------------------------------------------------------------- duration forecast

HALF_LIFE_DAYS = 3.0


def run_duration_forecast(lines: DataFrame, job_runs: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast each job's next run duration from its past runs.

    The forecast is a time-decayed mean of past durations: a run's weight
    halves every ``half_life_days`` before the job's latest run, so recent
    behaviour counts most. The alert threshold is that mean plus three
    decayed standard deviations. Both are sums over the job's runs --
    grouped aggregations combined map-side, with no per-job window.

    Returns ``project, job_id, n_runs, last_submitted_at, forecast_s,
    typical_s`` (the plain median) and ``threshold_s``.
    """
    durations = run_durations(lines).where(F.col("seconds").isNotNull()).select("run_id", "seconds")
    runs = distinct_runs(job_runs, "project", "job_id", "submitted_at")
    per_run = durations.join(runs, "run_id")
    keys = ["project", "job_id"]
    latest = per_run.groupBy(*keys).agg(F.max("submitted_at").alias("last_submitted_at"))
    per_run = per_run.join(latest, [per_run[k].eqNullSafe(latest[k]) for k in keys]).drop(*[latest[k] for k in keys])
    age_days = (F.unix_micros("last_submitted_at") - F.unix_micros("submitted_at")) / 86_400e6
    weighted = per_run.withColumn("w", F.pow(F.lit(0.5), age_days / half_life_days))
    agg = weighted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.max("last_submitted_at").alias("last_submitted_at"),
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("seconds")).alias("swx"),
        F.sum(F.col("w") * F.col("seconds") * F.col("seconds")).alias("swxx"),
        F.percentile_approx("seconds", 0.5, 10_000).alias("typical_s"),
    )
    mean = F.col("swx") / F.col("sw")
    var = F.greatest(F.col("swxx") / F.col("sw") - mean * mean, F.lit(0.0))
    return agg.select(
        *keys,
        "n_runs",
        "last_submitted_at",
        mean.alias("forecast_s"),
        F.col("typical_s").cast("double").alias("typical_s"),
        (mean + 3.0 * F.sqrt(var)).alias("threshold_s"),
    )
