"""Model jobs: metrics against SQL and hand-worked values, split rules, preprocessing, fit and scoring."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.operators import metrics, model as m
from clinlake.plans import modeling, operations
from clinlake.plans.cohort import readmission_features_table
from clinlake.sources.layers import read_layer
from tests.compare import assert_matches, spark_rows
from tests.conftest import duck_for

SQL_CASES = [
    (modeling.threshold_select, modeling.THRESHOLD_SELECT_SQL),
    (modeling.classification_metrics, modeling.CLASSIFICATION_METRICS_SQL),
    (modeling.average_precision, modeling.AVERAGE_PRECISION_SQL),
    (modeling.roc_auc, modeling.ROC_AUC_SQL),
    (modeling.numeric_preprocess, modeling.NUMERIC_PREPROCESS_SQL),
    (modeling.categorical_preprocess, modeling.CATEGORICAL_PREPROCESS_SQL),
    (modeling.scoring_input_validate, modeling.SCORING_INPUT_VALIDATE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_hand_worked_metrics(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, p double")
    best = metrics.best_threshold(scored).first()
    assert best.threshold == pytest.approx(0.11) and best.f1 == pytest.approx(0.8)
    assert metrics.average_precision(scored).first().average_precision == pytest.approx(0.8333333333)
    assert metrics.roc_auc(scored).first().roc_auc == pytest.approx(0.75)
    assert metrics.confusion_at(scored, 0.5).first().brier == pytest.approx(0.158125)


def test_confusion_from_published_counts(spark):
    rows = [(1, 0.9)] * 13 + [(0, 0.9)] * 57 + [(0, 0.05)] * 4
    c = metrics.confusion_at(spark.createDataFrame(rows, "y int, p double"), 0.1).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (13, 57, 0, 4)
    assert round(c.precision, 4) == 0.1857 and c.recall == 1.0
    assert round(c.specificity, 4) == 0.0656 and round(c.f1, 4) == 0.3133


def test_single_class_metrics_are_null(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4)], "y int, p double")
    assert metrics.roc_auc(scored).first().roc_auc is None
    assert metrics.average_precision(scored).first().average_precision is None


def test_split_of_twenty_patients(spark):
    # Twenty patients with two stays each; odd ids have one positive stay.
    rows = [(pid, pid * 10 + j, 1 if (pid % 2 == 1 and j == 0) else 0) for pid in range(1, 21) for j in range(2)]
    features = spark.createDataFrame(rows, "subject_id long, hadm_id long, readmitted_30d int")
    split = m.assign_splits(features)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 12, "validation": 4, "test": 4}
    per = {(r.stratum, r.split): r["count"] for r in split.groupBy("stratum", "split").count().collect()}
    assert per[(0, "test")] == per[(1, "test")] == 2
    assert split.select("subject_id").distinct().count() == 20
    again = m.assign_splits(features)
    assert spark_rows(split) == spark_rows(again)


def test_split_counts_follow_the_rule(spark, sf_mid):
    f = readmission_features_table(spark, sf_mid)
    split = m.assign_splits(f)
    for stratum, n in [(r.stratum, r["count"]) for r in split.groupBy("stratum").count().collect()]:
        t, v = m.split_sizes(n)
        got = {r.split: r["count"] for r in split.where(F.col("stratum") == stratum).groupBy("split").count().collect()}
        assert got.get("test", 0) == min(t, n)
        assert got.get("validation", 0) == min(v, max(0, n - t))
    rows = m.split_rows(f, split)
    assert rows.count() == f.count()
    assert rows.groupBy("subject_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def _newton(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    n = len(y)
    w = np.where(y == 1, n / (2.0 * y.sum()), n / (2.0 * (n - y.sum())))
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(xa @ beta)))
        grad = c * xa.T @ (w * (p - y)) + pen * beta
        hess = c * (xa.T * (w * p * (1 - p))) @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_fit_matches_newton_solve(spark, odd_dir):
    f = readmission_features_table(spark, odd_dir).cache()
    numeric, categorical = m.fit_numeric(f), m.fit_categorical(f)
    fitted = m.fit_logistic(f, numeric, categorical, 1.0)
    cols = m.design_columns(numeric, categorical)
    data = f.select(F.col("readmitted_30d").cast("double").alias("y"), *[c.alias(f"x{i}") for i, c in enumerate(cols)])
    pdf = data.toPandas()
    beta = _newton(pdf.drop(columns="y").to_numpy(), pdf["y"].to_numpy(), 1.0)
    assert fitted.intercept == pytest.approx(beta[0], abs=1e-4)
    assert np.allclose(fitted.coefficients, beta[1:], atol=1e-4)


def test_training_run_laws_and_reloaded_model(spark, odd_dir):
    report = modeling.run_training(spark, odd_dir)
    assert report["selected_c"] in m.C_GRID
    assert any(math.isclose(report["threshold"], t) for t in metrics.THRESHOLD_GRID)
    total = readmission_features_table(spark, odd_dir).count()
    assert report["train_rows"] + report["validation_rows"] + report["test_rows"] == total
    loaded = modeling.load_model(spark, report["model_path"])
    assert loaded.run_id == report["run_id"] and loaded.threshold == report["threshold"]
    req = spark.read.parquet(f"{odd_dir}/scoring_requests.parquet")
    a = m.score_requests(req, loaded)
    b = m.score_requests(req, modeling.load_model(spark, report["model_path"]))
    assert spark_rows(a) == spark_rows(b)
    bad = a.where(~F.col("valid"))
    assert bad.where(F.col("risk_probability").isNotNull() | F.col("model_run_id").isNotNull()).count() == 0
    ok = a.where("valid")
    assert ok.where((F.col("risk_probability") < 0) | (F.col("risk_probability") > 1)).count() == 0


def test_unseen_level_adds_nothing(spark, odd_dir):
    report = modeling.run_training(spark, odd_dir)
    fitted = modeling.load_model(spark, report["model_path"])
    rows = [(1, 60.0, 3.0, 1, "F", "HOME VISIT", "Medicare", None), (2, 60.0, 3.0, 1, "F", "NO SUCH TYPE", "Medicare", None)]
    df = spark.createDataFrame(
        rows,
        "request_id long, age_at_admission double, length_of_stay_days double, prior_admissions int, "
        "gender string, admission_type string, insurance string, requested_at timestamp",
    )
    probs = [r.risk_probability for r in m.score_requests(df, fitted).orderBy("request_id").collect()]
    assert probs[0] == probs[1]


def test_stream_scoring_equals_batch(spark, sf_small):
    batch = modeling.batch_risk_scoring(spark, sf_small)
    stream = operations.stream_risk_scoring(spark, sf_small)
    assert spark_rows(batch.drop("model_run_id")) == spark_rows(stream.drop("model_run_id"))


def test_median_paths_agree(spark):
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 10):
        values = [float(x) for x in rng.integers(0, 6, size=n)] + [None]
        df = spark.createDataFrame([(v,) for v in values], "x double")
        expected = float(np.median([v for v in values if v is not None]))
        assert m.exact_median(df, "x") == expected
        assert m.exact_medians(df, ["x"])["x"] == expected


def test_threshold_binning_matches_grid_comparison(spark):
    grid = list(metrics.THRESHOLD_GRID)
    values = grid + [0.0, 0.05, 0.0999999999, 0.95, 1.0] + [t + 1e-12 for t in grid] + [t - 1e-12 for t in grid]
    values += [round(float(x), 6) for x in np.random.default_rng(3).random(500)]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(metrics.thresholds_passed(F.col("p"))).collect()]
    assert got == [sum(1 for t in grid if v >= t) for v in values]


def test_split_summary_and_model_select(spark, odd_dir):
    summary = {r.split: r for r in modeling.split_summary(spark, odd_dir).collect()}
    rows = modeling.split_rows(spark, odd_dir)
    for name, r in summary.items():
        part = rows.where(F.col("split") == name)
        assert r.rows == part.count() and r.patients == part.select("subject_id").distinct().count()
        assert r.both_classes == (0 < r.positives < r.rows)
    select = modeling.model_select(spark, odd_dir).collect()
    assert sorted(r.c for r in select) == list(m.C_GRID)
    chosen = [r for r in select if r.selected]
    assert len(chosen) == 1
    best = max(r.validation_average_precision for r in select)
    assert chosen[0].validation_average_precision == best
    assert chosen[0].c == min(r.c for r in select if r.validation_average_precision == best)


def test_summary_without_any_run_is_one_empty_row(spark, tmp_path):
    (row,) = operations.summarize(spark, str(tmp_path / "history")).collect()
    assert set(row) == {None}


def test_operations_summary_is_one_consistent_row(spark, sf_small):
    rows = operations.operations_summary(spark, sf_small).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.pipeline_status == "SUCCESS" and r.selected_c in m.C_GRID
    assert r.readmission_feature_rows == readmission_features_table(spark, sf_small).count()
    assert r.index_documents > 0 and r.evaluation_queries > 0 and 0.0 <= r.mean_ndcg_at_5 <= 1.0


def _features(spark, patients):
    """Made-up stays: (subject_id, days of the stays' ends)."""
    rows = []
    for subject, days in patients:
        for i, d in enumerate(days):
            end = dt.datetime(2150, 1, 1) + dt.timedelta(days=d)
            label = (subject * 7 + i * 3) % 4 == 0
            gender = None if subject % 9 == 0 else "FM"[subject % 2]
            rows.append((subject, subject * 100 + i, end, gender, "URGENT" if i % 2 else "ELECTIVE", "Other", 30 + subject % 50, 1 + i, i, int(label)))
    schema = (
        "subject_id long, hadm_id long, prediction_cutoff timestamp_ntz, gender string, admission_type string, insurance string, "
        "age_at_admission int, length_of_stay_days int, prior_admissions int, readmitted_30d int"
    )
    return spark.createDataFrame(rows, schema)


def test_evaluation_on_later_patients(spark, tmp_path):
    patients = [(p, [p // 2, p // 2 + 30, 400 + p]) for p in range(1, 61)]
    features = _features(spark, patients)
    splits = {r.subject_id: r.split for r in m.assign_splits_by_time(features).collect()}
    order = sorted(splits, key=lambda p: (p // 2, p))
    assert [splits[p] for p in order] == ["train"] * 42 + ["validation"] * 9 + ["test"] * 9
    rows = {(r.dimension, r.value): r for r in modeling.evaluate_over_time(features, str(tmp_path)).collect()}
    total = rows["all", "all"]
    assert (total.rows, total.patients) == (27, 9) and ("gender", "None") in rows
    for dimension in modeling.SUBGROUPS:
        parts = [r for (d, _), r in rows.items() if d == dimension]
        for column in ("rows", "positives", "flagged"):
            assert sum(r[column] for r in parts) == total[column]
    scored = read_layer(spark, f"{tmp_path}/splits/test_scores")
    assert total.roc_auc == pytest.approx(metrics.roc_auc(scored).first().roc_auc)
    assert read_layer(spark, f"{tmp_path}/evaluation/calibration").agg(F.sum("rows")).first()[0] == 27


def test_evaluation_without_both_labels(spark, tmp_path):
    features = _features(spark, [(4 * p, [p]) for p in range(1, 21)])
    row = modeling.evaluate_over_time(features, str(tmp_path)).where("dimension = 'all'").first()
    assert (row.rows, row.positives, row.mean_probability, row.flagged, row.brier, row.roc_auc) == (3, 3, None, None, None, None)


def test_area_of_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(g, int(rng.random() < 0.4), float(np.round(rng.random(), 2))) for g in ("a", "b", None) for _ in range(200)] + [("one", 1, 0.5)]
    scored = spark.createDataFrame(rows, "g string, y int, p double")
    got = {r.g: r.roc_auc for r in metrics.roc_auc_by(scored, ["g"]).collect()}
    assert got.pop("one") is None
    for g, area in got.items():
        assert area == pytest.approx(metrics.roc_auc(scored.where(F.col("g").eqNullSafe(F.lit(g)))).first().roc_auc)
