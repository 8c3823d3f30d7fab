"""Clinical history jobs against SQL, and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from clinlake.operators import clean, history
from clinlake.plans import clinical
from tests.compare import assert_matches
from tests.conftest import duck_for

CASES = [
    (clinical.silver_icd_codes, clinical.SILVER_ICD_CODES_SQL),
    (clinical.clinical_features, clinical.CLINICAL_FEATURES_SQL),
    (clinical.lab_trends, clinical.LAB_TRENDS_SQL),
    (clinical.referential_checks, clinical.REFERENTIAL_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), duck_for(source), sql, digits=5)


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hour) + dt.timedelta(days=n)


def test_later_results_change_nothing(spark):
    cutoffs = spark.createDataFrame([(1, day(5))], "hadm_id long, prediction_cutoff timestamp_ntz")
    schema = "hadm_id long, labevent_id long, storetime timestamp_ntz, flag string"
    # Made-up results: in time (one twice), at the cutoff, after it, never stored, and of another stay.
    early = [(1, 10, day(1), "abnormal"), (1, 10, day(1), "abnormal"), (1, 11, day(5), None)]
    late = [(1, 12, day(5, 13), "abnormal"), (1, 13, None, "abnormal"), (2, 14, day(1), None), (None, 15, day(1), None)]
    for rows in (early, early + late):
        assert [tuple(r) for r in history.known_labs(cutoffs, spark.createDataFrame(rows, schema)).collect()] == [(1, 2, 1)]


def test_past_diagnoses(spark):
    # Made-up stays of one patient: two in a row, one that ends as it begins, and one at the same moment.
    stays = [(7, 1, day(0), day(2)), (7, 2, day(2), day(4)), (7, 3, day(6), day(6)), (7, 4, day(6), day(9)), (8, 5, day(9), day(9))]
    codes = [(1, 10, "A"), (1, 10, "B"), (2, 10, "B"), (2, 9, "B"), (3, 10, "C"), (3, 10, "A"), (4, 10, "D"), (5, 10, "A")]
    stays = spark.createDataFrame(stays, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    codes = spark.createDataFrame(codes, "hadm_id long, icd_version int, icd_code string")
    got = {r.hadm_id: r.past_diagnoses for r in history.past_diagnoses(stays, codes).collect()}
    assert got == {1: 0, 2: 2, 3: 3, 4: 4, 5: 0}


def test_slope_far_from_zero(spark):
    rows = [(1, 5, "mg", i, dt.datetime(2199, 1, 1) + dt.timedelta(seconds=i), 1e6 + i / 1024, None) for i in range(500)]
    schema = "subject_id long, itemid int, valueuom string, labevent_id long, charttime timestamp_ntz, valuenum double, flag string"
    got = history.lab_trends(spark.createDataFrame(rows + rows[:9], schema).repartition(7)).first()
    assert got.results == 500 and got.slope_per_day == pytest.approx(86400 / 1024, abs=1e-5)


def test_codes_are_cleaned_once_and_no_row_is_lost(spark):
    # Made-up codes; the rows with seq 2 and 5 share a key.
    texts = [" i10.9 ", "0a-1", None, "..é", "I10"]
    rows = [("f", i + 1, "f", 1, 1, 3 if t == "I10" else i + 2, t, 10) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "_source_path string, _source_seq long, _source_file string, subject_id long, hadm_id long, seq_num int, icd_code string, icd_version int")
    silver, quarantine = clean.clean_icd_codes(raw)
    assert {(r.seq_num, r.icd_code) for r in silver.collect()} == {(2, "I109"), (3, "I10")}
    assert {(r.icd_code, r._rejection_reason) for r in quarantine.collect()} == {("0a-1", "DUPLICATE_KEY"), (None, "INVALID_ICD_CODE"), ("..é", "INVALID_ICD_CODE")}


def test_failing_references_can_stop_a_run(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="orphan_keys"):
        clinical.check_references(spark, odd_dir, str(tmp_path), stop=True)
