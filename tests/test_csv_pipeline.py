"""CSV extracts: values that span lines, odd file names, and runs that fail."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from clinlake.plans import pipeline
from clinlake.sources import layers
from clinlake.sources.registry import registered_datasets

PATIENTS = "subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod\n"
ADMISSIONS = (
    "subject_id,hadm_id,admittime,dischtime,deathtime,admission_type,admit_provider_id,admission_location,"
    "discharge_location,insurance,language,marital_status,race,edregtime,edouttime,hospital_expire_flag\n"
)
# Made-up extracts: quoted text with commas, quotes, both kinds of line breaks and spaces at its ends.
ODD_TEXT = ' a, "b"\r\nc\nd\\ é '


def _stay(hadm_id: int, day: int, race: str) -> str:
    quoted = race.replace('"', '""')
    return f'1,{hadm_id},2150-01-{day:02d} 10:00:00,2150-01-{day + 1:02d} 10:00:00,,URGENT,,,"",Other,,,"{quoted}",,,0\n'


def _land(folder, patients: str, admissions: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, header, rows in (("patients", PATIENTS, patients), ("admissions", ADMISSIONS, admissions)):
        with gzip.open(os.path.join(folder, f"{name}.csv.gz"), "wb") as f:
            f.write((header + rows).encode())
    return str(folder)


def test_text_arrives_unchanged_with_its_checksum(spark, tmp_path):
    source = _land(tmp_path / "odd name+x%20é", "1,M,40,2150,,\n", _stay(7, 1, "first") + _stay(7, 1, ODD_TEXT) + _stay(8, 9, "x"))
    registry = registered_datasets("csv")
    assert pipeline.run_medallion(spark, source, f"{tmp_path}/lake", registry)["status"] == "SUCCESS"
    silver = {r.hadm_id: r for r in layers.read_layer(spark, f"{tmp_path}/lake/silver/admissions").collect()}
    assert silver[7].race == ODD_TEXT and silver[8].race == "x"
    bronze = layers.read_layer(spark, f"{tmp_path}/lake/bronze/admissions").collect()
    with open(os.path.join(source, "admissions.csv.gz"), "rb") as f:
        assert {r._source_sha256 for r in bronze} == {hashlib.sha256(f.read()).hexdigest()}
    assert {(r.discharge_location, r.admission_location) for r in bronze} == {("", None)}
    assert {r._source_file for r in bronze} == {"admissions.csv.gz"}


@pytest.mark.parametrize("bad", ["1,M,old,2150,,\n", None])
def test_malformed_files_leave_earlier_tables(spark, tmp_path, bad):
    registry, lake = registered_datasets("csv"), f"{tmp_path}/lake"
    pipeline.run_medallion(spark, _land(tmp_path / "good", "1,M,40,2150,,\n", _stay(7, 1, "x")), lake, registry)
    tables = ["silver/patients", "silver/admissions", "gold/readmission_features", "gold/patient_360"]
    before = [layers.current_version(spark, f"{lake}/{t}")["version"] for t in tables]
    source = _land(tmp_path / "bad", bad or "", _stay(9, 1, "y"))
    if bad is None:
        with gzip.open(os.path.join(source, "patients.csv.gz"), "wb") as f:
            f.write(b"subject_id,gender\n1,M\n")
    assert pipeline.run_medallion(spark, source, lake, registry)["status"] == "FAILED"
    assert before == [layers.current_version(spark, f"{lake}/{t}")["version"] for t in tables]


def test_a_release_is_seen_as_a_whole(spark, tmp_path):
    root, df = str(tmp_path), spark.range(1)
    for n in (1, 2):
        release = layers.Release(spark, root)
        back = [release.write(df.selectExpr(f"{n} as v"), t) for t in ("a", "b")]
        assert [b.first().v for b in back] == [n, n]
        if n == 1:
            assert layers.current_version(spark, f"{root}/a") is None
            release.publish()
    assert [layers.read_layer(spark, f"{root}/{t}").first().v for t in ("a", "b")] == [1, 1]
