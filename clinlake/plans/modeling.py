"""Model jobs: splits, preprocessing, fitting, selection, training runs and scoring.

The metric jobs (threshold_select, classification_metrics, average_precision,
roc_auc) score every feature row with a fixed logistic formula, so the
metric code is checked on data-derived probabilities independent of any fit.
The training run writes its splits, saves the fitted model as JSON keyed by
the training data's fingerprint, and appends one row to a model-runs table;
the scoring jobs load that saved model.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions.text import none_text
from clinlake.operators import metrics, model as m, quality
from clinlake.plans.cohort import COHORT_CTES, readmission_features_table
from clinlake.plans.concurrency import run_all
from clinlake.session import new_run_id, run_folder, shared_root
from clinlake.sources.audit import utc_now
from clinlake.sources.files import list_names, read_text, write_text
from clinlake import code_digest
from clinlake.sources.layers import write_and_read
from clinlake.sources.manifest import source_key
from clinlake.sources.registry import registered_datasets
from clinlake.sources.scan import read_table


def fixed_score(features: DataFrame) -> Column:
    """A fixed logistic score of the feature row, rounded to 6 decimals."""
    z = (
        F.lit(-2.0)
        + F.lit(0.25) * F.col("prior_admissions")
        + F.lit(0.02) * (F.col("age_at_admission") - F.lit(60))
        - F.lit(0.05) * F.col("length_of_stay_days")
    )
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), 6)


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    f = readmission_features_table(spark, source_dir)
    return f.select(F.col("readmitted_30d").alias("y"), fixed_score(f).alias("p"))


def threshold_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-F1 grid threshold of the fixed score over all feature rows."""
    return metrics.best_threshold(_scored(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts and metrics of the fixed score at threshold 0.5."""
    return metrics.confusion_at(_scored(spark, source_dir), 0.5)


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-wise average precision of the fixed score."""
    return metrics.average_precision(_scored(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC area of the fixed score, ties counted half."""
    return metrics.roc_auc(_scored(spark, source_dir))


# --- splits -------------------------------------------------------------------------


def patient_disjoint_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature-table patient with stratum and split."""
    return m.assign_splits(readmission_features_table(spark, source_dir))


def split_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row with its patient's split."""
    f = readmission_features_table(spark, source_dir)
    return m.split_rows(f, m.assign_splits(f)).select("hadm_id", "subject_id", "split")


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, patients and positives per split, with the both-classes check."""
    f = readmission_features_table(spark, source_dir)
    return m.split_summary(m.split_rows(f, m.assign_splits(f)))


# --- preprocessing and fit on the whole table ------------------------------------


def numeric_preprocess(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, mean, population deviation and scale of each numeric feature."""
    stats = m.fit_numeric(readmission_features_table(spark, source_dir))
    return spark.createDataFrame(
        [(s.feature, s.median, s.mean, s.std, s.scale) for s in stats],
        "feature string, median double, mean double, std double, scale double",
    )


def categorical_preprocess(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels in code-point order with counts and the imputation mode."""
    levels = m.fit_categorical(readmission_features_table(spark, source_dir))
    rows = [
        (c.feature, lv, i, n, lv == c.mode)
        for c in levels
        for i, (lv, n) in enumerate(zip(c.levels, c.counts), start=1)
    ]
    return spark.createDataFrame(rows, "feature string, level string, position int, rows bigint, is_mode boolean")


def logistic_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression (C = 1) on all feature rows."""
    data_root = run_folder(spark, "logistic_fit")
    f = write_and_read(readmission_features_table(spark, source_dir), data_root, "gold/readmission_features")
    fitted = m.fit_logistic(f, m.fit_numeric(f), m.fit_categorical(f), 1.0)
    return m.coefficient_table(spark, fitted)


# --- training ------------------------------------------------------------------------

TRAINING_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_fingerprint", T.StringType()),
        T.StructField("selected_c", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("train_patients", T.LongType()),
        T.StructField("validation_patients", T.LongType()),
        T.StructField("test_patients", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("specificity", T.DoubleType()),
        T.StructField("brier", T.DoubleType()),
    ]
)

MODEL_RUN_SCHEMA = T.StructType(
    list(TRAINING_REPORT_SCHEMA.fields)
    + [
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)


def save_model(spark: SparkSession, fitted: m.ReadmissionModel, path: str) -> str:
    """Save a fitted model (statistics, levels, coefficients, threshold) as JSON."""
    write_text(spark, f"{path}/model.json", fitted.to_json())
    return path


def load_model(spark: SparkSession, path: str) -> m.ReadmissionModel:
    text = read_text(spark, f"{path}/model.json")
    if text is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return m.ReadmissionModel.from_json(text)


def model_select_table(train: DataFrame, validation: DataFrame, numeric, categorical):
    """Fit each C on train and score validation average precision; returns (rows, models, best C).

    The fits are independent, so they run as concurrent Spark jobs.
    """

    def fit_and_score(c: float):
        fitted = m.fit_logistic(train, numeric, categorical, c)
        scored = validation.select(F.col(m.LABEL).alias("y"), fitted.probability().alias("p"))
        return float(c), metrics.average_precision(scored).first()["average_precision"], fitted

    outcomes = run_all([(lambda c=c: fit_and_score(c)) for c in m.C_GRID])
    results = [(c, ap) for c, ap, _ in outcomes]
    models = {c: fitted for c, _, fitted in outcomes}
    best = max(results, key=lambda r: (r[1] if r[1] is not None else float("-inf"), -r[0]))[0]
    return [(c, ap, c == best) for c, ap in results], models, best


def select_model(train: DataFrame, validation: DataFrame) -> tuple[m.ReadmissionModel, float]:
    """The model that ranks the validation rows best, with the threshold that suits them, and its C."""
    _, models, best_c = model_select_table(train, validation, m.fit_numeric(train), m.fit_categorical(train))
    chosen = models[best_c]
    scored = validation.select(F.col(m.LABEL).alias("y"), chosen.probability().alias("p"))
    best = metrics.best_threshold(scored).first()
    chosen.threshold = float(best["threshold"]) if best else metrics.THRESHOLD_GRID[0]
    return chosen, best_c


def train_readmission_model(spark: SparkSession, features: DataFrame, work_dir: str, seed: int = 42) -> dict:
    """Split, fit, select, threshold, evaluate once on test, save and record.

    ``features`` is the readmission feature table (written, so every pass
    re-reads it rather than recomputing it). Returns the report as a dict
    with the saved model's path.
    """
    t0 = time.monotonic()
    run_id = new_run_id()
    fingerprint = quality.fingerprint(features, "readmission_features").first()["fingerprint"]
    assignment = m.assign_splits(features, seed)
    rows = write_and_read(m.split_rows(features, assignment), work_dir, "splits/rows")
    summary = {r["split"]: r for r in m.split_summary(rows).collect()}
    total = features.agg(F.count_if(F.col(m.LABEL) == 1).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if not (0 < total["pos"] < total["n"]):
        raise ValueError("the feature table must hold both labels")
    for name in ("train", "validation", "test"):
        if name not in summary or not summary[name]["both_classes"]:
            raise ValueError(f"split {name!r} must hold both labels")
    train = rows.where(F.col("split") == "train")
    validation = rows.where(F.col("split") == "validation")
    test = rows.where(F.col("split") == "test")
    chosen, best_c = select_model(train, validation)
    threshold = chosen.threshold
    chosen.run_id = run_id
    chosen.metadata = {"dataset_fingerprint": fingerprint, "seed": seed}
    # The test split is scored once, after selection; the metrics read those scores.
    test_scored = write_and_read(
        test.select(F.col(m.LABEL).alias("y"), chosen.probability().alias("p")), work_dir, "splits/test_scores"
    )
    conf, roc, ap = run_all(
        [
            lambda: metrics.confusion_at(test_scored, threshold).first(),
            lambda: metrics.roc_auc(test_scored).first()["roc_auc"],
            lambda: metrics.average_precision(test_scored).first()["average_precision"],
        ]
    )
    model_path = save_model(spark, chosen, f"{work_dir}/model")
    report = {
        "run_id": run_id,
        "dataset_fingerprint": fingerprint,
        "selected_c": best_c,
        "threshold": threshold,
        "train_patients": summary["train"]["patients"],
        "validation_patients": summary["validation"]["patients"],
        "test_patients": summary["test"]["patients"],
        "train_rows": summary["train"]["rows"],
        "validation_rows": summary["validation"]["rows"],
        "test_rows": summary["test"]["rows"],
        "roc_auc": roc,
        "pr_auc": ap,
        "precision": conf["precision"],
        "recall": conf["recall"],
        "f1": conf["f1"],
        "specificity": conf["specificity"],
        "brier": conf["brier"],
        "trained_at": utc_now(),
        "duration_seconds": time.monotonic() - t0,
        "model_path": model_path,
    }
    return report


def model_registry(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/clinlake/models"


def record_model_run(spark: SparkSession, report: dict, registry: str) -> None:
    row = tuple(report[f.name] for f in MODEL_RUN_SCHEMA.fields)
    spark.createDataFrame([row], MODEL_RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{registry}/model_runs")


def _fingerprint_folder(spark: SparkSession, fingerprint: str) -> str:
    return f"{model_registry(spark)}/by_fingerprint/{fingerprint}"


def latest_model_path(spark: SparkSession, fingerprint: str) -> str | None:
    """Path of the newest model registered under this key, if any."""
    names = [n for n in list_names(spark, _fingerprint_folder(spark, fingerprint)) if n.endswith(".txt")]
    if not names:
        return None
    return read_text(spark, f"{_fingerprint_folder(spark, fingerprint)}/{names[-1]}")


def trained_model(spark: SparkSession, source_dir: str) -> tuple[m.ReadmissionModel, dict | None]:
    """The newest saved model for these raw tables, training one when none exists.

    Models are registered under the checksums of the raw patients and
    admissions files and the library version (the feature table is a
    deterministic function of both), so the same data reuses its latest
    model and changed data trains a new one. The model itself records the
    feature table's content fingerprint as its training lineage.
    """
    key = raw_key(spark, source_dir)
    saved = latest_model_path(spark, key)
    if saved:
        return load_model(spark, saved), None
    report = run_training(spark, source_dir)
    return load_model(spark, report["model_path"]), report


def raw_key(spark: SparkSession, source_dir: str) -> str:
    """Registry key of everything trained from these raw patients and admissions with this code."""
    return source_key(spark, source_dir, registered_datasets(), ["patients", "admissions"], f"clinlake {code_digest()}")


def run_training(spark: SparkSession, source_dir: str) -> dict:
    """Train on the feature table, save the model, record the run and register it."""
    work = run_folder(spark, "training_run")
    features = write_and_read(readmission_features_table(spark, source_dir), work, "gold/readmission_features")
    report = train_readmission_model(spark, features, work)
    registry = model_registry(spark)
    record_model_run(spark, report, registry)
    stamp = f"{int(time.time() * 1000):015d}-{report['run_id']}"
    write_text(spark, f"{_fingerprint_folder(spark, raw_key(spark, source_dir))}/{stamp}.txt", report["model_path"])
    return report


def training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the readmission model once and return its report row."""
    report = run_training(spark, source_dir)
    row = tuple(report[f.name] for f in TRAINING_REPORT_SCHEMA.fields)
    return spark.createDataFrame([row], TRAINING_REPORT_SCHEMA)


def model_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation average precision of each C, with the selected one marked."""
    work = run_folder(spark, "model_select")
    features = write_and_read(readmission_features_table(spark, source_dir), work, "gold/readmission_features")
    rows = write_and_read(m.split_rows(features, m.assign_splits(features)), work, "splits/rows")
    train = rows.where(F.col("split") == "train")
    validation = rows.where(F.col("split") == "validation")
    table, _, _ = model_select_table(train, validation, m.fit_numeric(train), m.fit_categorical(train))
    return spark.createDataFrame(table, "c double, validation_average_precision double, selected boolean")


# --- evaluation over time ----------------------------------------------------------------

SUBGROUPS = ("gender", "admission_type", "insurance")


def evaluate_over_time(features: DataFrame, folder: str) -> DataFrame:
    """Train on earlier patients and evaluate on the last ones, as a whole and per subgroup.

    Rows of other patients that do not end before the test rows begin are left
    out, as nobody would know them yet. Writes a calibration table. If the
    training rows have one label only, the model's columns are NULL.
    """
    rows = m.split_rows(features, m.assign_splits_by_time(features))
    rows = write_and_read(rows, folder, "splits/rows")
    test = rows.where("split = 'test'")
    begin = test.agg(F.min("prediction_cutoff")).first()[0]
    earlier = rows.where((F.col("split") != "test") & (F.col("prediction_cutoff") < F.lit(begin and str(begin)).cast("timestamp_ntz")))
    train, validation = (earlier.where(F.col("split") == s) for s in ("train", "validation"))
    fitted = None
    if train.select(m.LABEL).distinct().count() > 1:
        fitted, _ = select_model(train, validation)
    probability = fitted.probability() if fitted else F.lit(None).cast("double")
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))]
    groups += [F.struct(F.lit(c).alias("dimension"), none_text(F.col(c)).alias("value")) for c in SUBGROUPS]
    scored = test.select("subject_id", F.col(m.LABEL).alias("y"), probability.alias("p"), F.array(*groups).alias("groups"))
    scored = write_and_read(scored, folder, "splits/test_scores")
    if fitted:
        write_and_read(metrics.calibration(scored), folder, "evaluation/calibration")
    each = scored.select("subject_id", "y", "p", F.explode("groups").alias("g")).select("subject_id", "y", "p", "g.*")
    flagged = F.count_if(F.col("p") >= fitted.threshold) if fitted else F.lit(None).cast("bigint")
    measures = each.groupBy("dimension", "value").agg(
        F.count("*").alias("rows"),
        F.count_distinct("subject_id").alias("patients"),
        F.count_if(F.col("y") == 1).alias("positives"),
        F.avg("p").alias("mean_probability"),
        flagged.alias("flagged"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
    )
    areas = metrics.roc_auc_by(each.where("p is not null"), ["dimension", "value"])
    return write_and_read(measures.join(areas, ["dimension", "value"], "left"), folder, "evaluation/subgroups")


def temporal_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the readmission model does on later patients than it was trained on, per subgroup."""
    folder = run_folder(spark, "temporal_evaluation")
    features = write_and_read(readmission_features_table(spark, source_dir), folder, "gold/readmission_features")
    return evaluate_over_time(features, folder)


# --- scoring ---------------------------------------------------------------------------


def scoring_input_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scoring request with its violated fields."""
    req = read_table(spark, source_dir, "scoring_requests")
    v = m.scoring_violations()
    return req.select("request_id", (F.size(v) == 0).alias("valid"), v.alias("violations"))


def batch_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every scoring request with the saved model; write scored rows by request_id."""
    fitted, _ = trained_model(spark, source_dir)
    scored = m.score_requests(read_table(spark, source_dir, "scoring_requests"), fitted)
    return write_and_read(scored, run_folder(spark, "batch_risk_scoring"), "scores/risk")


# --- SQL statements of the same results -------------------------------------------

_FEATURES_CTE = f"""{COHORT_CTES},
features AS (
  SELECT hadm_id, gender, admission_type, insurance, age_at_admission, length_of_stay_days, prior_admissions,
         CASE WHEN days_to_next_admission BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS y
  FROM hist WHERE hospital_expire_flag <> 1
)"""

_SCORED_CTE = f"""{_FEATURES_CTE},
scored AS (
  SELECT y, round(1.0::DOUBLE / (1.0::DOUBLE + exp(-(-2.0::DOUBLE + 0.25::DOUBLE * prior_admissions
           + 0.02::DOUBLE * (age_at_admission - 60) - 0.05::DOUBLE * length_of_stay_days))), 6) AS p
  FROM features
)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORED_CTE},
c AS (
  SELECT count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp,
         avg((p - y) * (p - y)) AS brier
  FROM scored
)
SELECT tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       brier
FROM c
"""

THRESHOLD_SELECT_SQL = f"""
WITH {_SCORED_CTE},
grid AS (SELECT 0.1::DOUBLE + 0.01::DOUBLE * i AS threshold FROM range(81) t(i)),
c AS (
  SELECT g.threshold,
         count(*) FILTER (WHERE s.p >= g.threshold AND s.y = 1) AS tp,
         count(*) FILTER (WHERE s.p >= g.threshold AND s.y <> 1) AS fp,
         count(*) FILTER (WHERE s.p < g.threshold AND s.y = 1) AS fn,
         count(*) FILTER (WHERE s.p < g.threshold AND s.y <> 1) AS tn
  FROM grid g, scored s GROUP BY g.threshold
)
SELECT threshold, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       tp, fp, fn, tn
FROM c ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED_CTE},
d AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS n FROM scored GROUP BY p),
c AS (SELECT p, pos, sum(pos) OVER (ORDER BY p DESC) AS cpos, sum(n) OVER (ORDER BY p DESC) AS cn FROM d),
t AS (SELECT sum(pos) AS positives, sum(n) AS rows FROM d)
SELECT t.rows, t.positives,
       CASE WHEN t.positives = 0 THEN NULL ELSE (SELECT sum(pos / t.positives * cpos / cn) FROM c) END
         AS average_precision
FROM t
"""

ROC_AUC_SQL = f"""
WITH {_SCORED_CTE},
pos AS (SELECT p FROM scored WHERE y = 1),
neg AS (SELECT p FROM scored WHERE y <> 1),
u AS (
  SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS u
  FROM pos a, neg b
)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE u / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
FROM u
"""

SCORING_INPUT_VALIDATE_SQL = """
WITH v AS (
  SELECT request_id, list_filter([
    CASE WHEN coalesce(NOT (age_at_admission BETWEEN 0 AND 120), true) THEN 'age_at_admission' END,
    CASE WHEN coalesce(NOT (length_of_stay_days BETWEEN 0 AND 365), true) THEN 'length_of_stay_days' END,
    CASE WHEN coalesce(NOT (prior_admissions BETWEEN 0 AND 1000), true) THEN 'prior_admissions' END,
    CASE WHEN coalesce(NOT (length(gender) BETWEEN 1 AND 20), true) THEN 'gender' END,
    CASE WHEN coalesce(NOT (length(admission_type) BETWEEN 1 AND 100), true) THEN 'admission_type' END,
    CASE WHEN coalesce(NOT (length(insurance) BETWEEN 1 AND 100), true) THEN 'insurance' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM scoring_requests
)
SELECT request_id, len(violations) = 0 AS valid, violations FROM v
"""

NUMERIC_PREPROCESS_SQL = f"""
WITH {_FEATURES_CTE},
med AS (
  SELECT median(age_at_admission) AS m_age, median(length_of_stay_days) AS m_los,
         median(prior_admissions) AS m_prior FROM features
),
filled AS (
  SELECT coalesce(age_at_admission, m_age) AS a, coalesce(length_of_stay_days, m_los) AS l,
         coalesce(prior_admissions, m_prior) AS r, m_age, m_los, m_prior
  FROM features, med
),
s AS (
  SELECT any_value(m_age) AS m_age, avg(a) AS mean_a, stddev_pop(a) AS sd_a,
         any_value(m_los) AS m_los, avg(l) AS mean_l, stddev_pop(l) AS sd_l,
         any_value(m_prior) AS m_prior, avg(r) AS mean_r, stddev_pop(r) AS sd_r
  FROM filled
)
SELECT 'age_at_admission' AS feature, m_age::DOUBLE AS median, mean_a AS mean, sd_a AS std,
       CASE WHEN sd_a = 0 THEN 1.0 ELSE sd_a END AS scale FROM s
UNION ALL
SELECT 'length_of_stay_days', m_los::DOUBLE, mean_l, sd_l, CASE WHEN sd_l = 0 THEN 1.0 ELSE sd_l END FROM s
UNION ALL
SELECT 'prior_admissions', m_prior::DOUBLE, mean_r, sd_r, CASE WHEN sd_r = 0 THEN 1.0 ELSE sd_r END FROM s
"""

CATEGORICAL_PREPROCESS_SQL = f"""
WITH {_FEATURES_CTE},
stacked AS (
  SELECT 'gender' AS feature, gender AS level FROM features
  UNION ALL SELECT 'admission_type', admission_type FROM features
  UNION ALL SELECT 'insurance', insurance FROM features
),
c AS (SELECT feature, level, count(*) AS rows FROM stacked WHERE level IS NOT NULL GROUP BY feature, level)
SELECT feature, level,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY level) AS INTEGER) AS position,
       rows,
       row_number() OVER (PARTITION BY feature ORDER BY rows DESC, level) = 1 AS is_mode
FROM c
"""
