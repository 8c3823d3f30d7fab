"""No row is lost or changed on the way to Silver, and a failed run says so."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from clinlake.operators import clean, retrieval
from clinlake.plans import pipeline
from clinlake.sources.layers import read_layer
from clinlake.sources.registry import registered_datasets
from clinlake.sources.scan import scan_typed

ADMISSIONS = registered_datasets()["admissions"].fixed_schema


def admission(hadm_id: int, admitted: str, left: str, insurance: str = "Other") -> tuple:
    """A made-up raw admission row."""
    known = {"subject_id": 1, "hadm_id": hadm_id, "admittime": admitted, "dischtime": left, "insurance": insurance, "hospital_expire_flag": 0}
    return tuple(known.get(f.name) for f in ADMISSIONS.fields)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_files_with_one_base_name_keep_all_rows(spark, tmp_path):
    for day, insurance in ((0, "old"), (1, "new")):
        spark.createDataFrame([admission(7, "2150-01-01 00:00:00", "2150-01-02 00:00:00", insurance)], ADMISSIONS).coalesce(1).write.parquet(str(tmp_path / "made"))
        (tmp_path / f"raw/day={day}").mkdir(parents=True)
        next((tmp_path / "made").glob("part-*.parquet")).rename(tmp_path / f"raw/day={day}/part-0.parquet")
        (tmp_path / "made").rename(tmp_path / f"made{day}")
    silver, quarantine = clean.clean_admissions(scan_typed(spark, str(tmp_path / "raw"), ADMISSIONS))
    assert [r.insurance for r in silver.collect()] == ["new"]
    assert [(r.insurance, r._rejection_reason) for r in quarantine.collect()] == [("old", clean.DUPLICATE_ADMISSION)]


def test_times_that_a_session_zone_skips_survive(spark, tmp_path, new_york):
    rows = [admission(1, "2150-03-08 02:30:00", "2150-03-09T01:00:00"), admission(2, "2150-02-30 10:00:00", "soon")]
    spark.createDataFrame(rows, ADMISSIONS).write.parquet(str(tmp_path / "raw"))
    silver, quarantine = clean.clean_admissions(scan_typed(spark, str(tmp_path / "raw"), ADMISSIONS))
    assert silver.select(F.col("admittime").cast("string")).first()[0] == "2150-03-08 02:30:00"
    assert "2150-03-08 02:30:00" in retrieval.admission_documents(silver).first().text
    assert [(r.admittime, r.dischtime) for r in quarantine.collect()] == [("2150-02-30 10:00:00", "soon")]


def test_failed_ingest_fails_the_run_and_keeps_silver(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    assert pipeline.run_medallion(spark, sf_small, root)["status"] == "SUCCESS"
    before = {name: read_layer(spark, f"{root}/{name}").inputFiles() for name in ("silver/patients", "gold/patient_360")}
    registry = registered_datasets()
    registry["patients"] = dataclasses.replace(registry["patients"], required=(*registry["patients"].required, "absent"))
    report = pipeline.run_medallion(spark, sf_small, root, registry)
    assert (report["status"], report["profiles"]) == ("FAILED", [])
    assert before == {name: read_layer(spark, f"{root}/{name}").inputFiles() for name in before}


def test_failed_write_gives_a_failed_row_beside_the_others(spark, sf_small, tmp_path):
    registry = registered_datasets()
    registry["patients"] = dataclasses.replace(registry["patients"], partition_columns=("absent",))
    results, _ = pipeline.ingest_registered(spark, sf_small, str(tmp_path / "lake"), ["patients", "admissions"], registry)
    assert {r.dataset: r.status for r in results.collect()} == {"patients": "FAILED", "admissions": "SUCCESS"}
