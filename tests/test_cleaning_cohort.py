"""Cleaning and cohort jobs against their SQL statements, plus conservation laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinlake.plans import cleaning, cohort
from tests.compare import assert_matches
from tests.conftest import duck_for

CASES = [
    (cleaning.timestamp_normalize, cleaning.TIMESTAMP_NORMALIZE_SQL),
    (cleaning.patient_validate, cleaning.PATIENT_VALIDATE_SQL),
    (cleaning.admission_validate, cleaning.ADMISSION_VALIDATE_SQL),
    (cleaning.dedup_latest, cleaning.DEDUP_LATEST_SQL),
    (cleaning.silver_patients, cleaning.SILVER_PATIENTS_SQL),
    (cleaning.silver_admissions, cleaning.SILVER_ADMISSIONS_SQL),
    (cleaning.quarantine_union, cleaning.QUARANTINE_UNION_SQL),
    (cleaning.bronze_silver_reconciliation, cleaning.BRONZE_SILVER_RECONCILIATION_SQL),
    (cohort.readmission_features, cohort.READMISSION_FEATURES_SQL),
    (cohort.readmission_features_elapsed, cohort.READMISSION_FEATURES_ELAPSED_SQL),
    (cohort.admission_patient_join, cohort.ADMISSION_PATIENT_JOIN_SQL),
    (cohort.next_admission_gap, cohort.NEXT_ADMISSION_GAP_SQL),
    (cohort.prior_admissions, cohort.PRIOR_ADMISSIONS_SQL),
    (cohort.stay_measures, cohort.STAY_MEASURES_SQL),
    (cohort.readmission_label, cohort.READMISSION_LABEL_SQL),
    (cohort.admission_summary, cohort.ADMISSION_SUMMARY_SQL),
    (cohort.patient_360, cohort.PATIENT_360_SQL),
    (cohort.patient_lookup, cohort.PATIENT_LOOKUP_SQL),
    (cohort.patient_timeline, cohort.PATIENT_TIMELINE_SQL),
    (cohort.patient_list, cohort.PATIENT_LIST_SQL),
    (cohort.join_cardinality_check, cohort.JOIN_CARDINALITY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[8:10], ids=[c[0].__name__ for c in CASES[8:10]])
def test_features_match_sql_at_sf001(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), duck_for(sf_mid), sql)


def test_reconciliation_balances(spark, odd_dir):
    rows = cleaning.bronze_silver_reconciliation(spark, odd_dir).collect()
    assert {r.dataset for r in rows} == {"patients", "admissions"}
    assert all(r.balanced for r in rows)
    assert all(r.duplicate_rows > 0 and r.invalid_rows > 0 for r in rows)


def test_features_are_one_row_per_admission(spark, sf_mid):
    df = cohort.readmission_features(spark, sf_mid)
    assert df.count() == df.select("hadm_id").distinct().count()
    assert df.where(F.col("readmitted_30d").isNull()).count() == 0


def test_split_history_equals_single_window(spark, odd_dir):
    from clinlake.operators import cohort as ops

    sp, sa = cohort._silver(spark, odd_dir, cohort.JOIN_PATIENT, cohort.TIMELINE_STAY)
    joined = ops.admission_patient_join(
        sa.select("subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag"), sp
    )
    cols = ["hadm_id", "subject_id", "next_hadm_id", "days_to_next_admission", "prior_admissions"]
    plain = ops.with_history(joined).select(*cols)
    # Few, large range partitions force patients to span partition boundaries.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        split = ops.with_history(joined, split=True).select(*cols)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
        timeline_split = ops.patient_timeline(sa, split=True).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, timeline_split)) == sorted(map(tuple, ops.patient_timeline(sa).collect()))


def test_one_patient_with_a_third_of_the_stays(spark):
    import datetime as dt

    from clinlake.operators import cohort as ops

    # Made-up stays for the test: patient 1 holds most rows, with same-time ties.
    base = dt.datetime(2150, 1, 1)
    rows = [(1, 1000 + i, base + dt.timedelta(days=i // 2), base + dt.timedelta(days=i // 2, hours=5), 0) for i in range(300)]
    rows += [(k, 5000 + k, base, base + dt.timedelta(hours=1), 0) for k in range(2, 200)]
    schema = "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, hospital_expire_flag int"
    df = spark.createDataFrame(rows, schema)
    cols = ["hadm_id", "_seq", "_next_admittime", "_next_hadm_id"]
    plain = sorted(map(tuple, ops.stay_sequence(df).select(*cols).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        split = sorted(map(tuple, ops.stay_sequence(df, split=True).select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert split == plain
