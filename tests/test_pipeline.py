"""Ingest, quality, storage and audit jobs: SQL comparisons, hand-built cases and laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinlake.operators import quality
from clinlake.plans import pipeline
from clinlake.sources import layers, manifest, registry, scan
from clinlake.sources.audit import RunLedger
from clinlake.sources.manifest import source_manifest
from tests.compare import assert_matches, spark_rows
from tests.conftest import duck_for

RULE_COLUMNS = ["dataset", "rule", "status", "severity", "records_checked", "records_failed", "failure_percentage"]


@pytest.mark.parametrize("job,sql", [(pipeline.dq_not_null, pipeline.DQ_NOT_NULL_SQL), (pipeline.dq_unique, pipeline.DQ_UNIQUE_SQL)])
def test_key_rules_match_sql(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    assert df.select("run_id").distinct().count() == 1
    assert_matches(df.select(*RULE_COLUMNS), duck_for(odd_dir), sql)


def test_unique_counts_null_keys_as_one_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (1, None), (1, None), (2, 3)], "a int, b int")
    out = quality.key_counts(df, ["a", "b"]).first()
    assert (out.rows, out.distinct_keys, out.null_key_rows) == (5, 3, 4)


def test_bronze_ingest_and_ledger(spark, odd_dir):
    results = {r.dataset: r for r in pipeline.bronze_ingest(spark, odd_dir).collect()}
    con = duck_for(odd_dir)
    for name in registry.registered_datasets():
        assert results[name].status == "SUCCESS"
        assert results[name].records_processed == con.execute(f"select count(*) from {name}").fetchone()[0]
    ledger = pipeline.run_ledger(spark, odd_dir).collect()
    assert len(ledger) == 6 and {r.status for r in ledger} == {"SUCCESS"}
    assert all(r.started_at <= r.completed_at for r in ledger)
    assert {r.pipeline_name for r in ledger} == {f"bronze_ingestion_{n}" for n in registry.registered_datasets()}


def test_ingest_reports_all_missing_columns_and_writes_nothing(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="src-")
    spark.read.parquet(os.path.join(odd_dir, "patients.parquet")).drop("gender", "anchor_age").write.parquet(
        os.path.join(src, "patients.parquet")
    )
    data_root = tempfile.mkdtemp(prefix="data-")
    results, _ = pipeline.ingest_registered(spark, src, data_root, ["patients"])
    row = results.first()
    assert row.status == "FAILED" and row.missing_columns == ["gender", "anchor_age"] and row.records_processed == 0
    assert layers.current_version(spark, f"{data_root}/bronze/patients") is None
    states = RunLedger(spark, f"{data_root}/_ledger/pipeline_runs").current().collect()
    assert [s.status for s in states] == ["FAILED"]


@pytest.mark.parametrize("bad", ["/abs/path", "../outside", "a/../../b", "s3://bucket/x"])
def test_spec_paths_must_stay_relative(bad):
    with pytest.raises(registry.SpecError):
        registry.DatasetSpec("x", source=bad, bronze="bronze/x", keys=("k",), required=("k",))
    with pytest.raises(registry.SpecError):
        registry.DatasetSpec("x", source="x.parquet", bronze=bad, keys=("k",), required=("k",))


def test_manifest_reports_every_problem_together(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="manifest-")
    spark.read.parquet(os.path.join(odd_dir, "patients.parquet")).coalesce(1).write.parquet(
        os.path.join(src, "patients.parquet")
    )
    os.makedirs(os.path.join(src, "admissions.parquet"))
    open(os.path.join(src, "admissions.parquet", "part-0.parquet"), "wb").close()
    reg = registry.registered_datasets()
    rows = source_manifest(spark, src, reg, ["patients", "admissions", "labevents", "nonsense"]).collect()
    status = {r.dataset: r.status for r in rows}
    assert status == {"patients": "OK", "admissions": "EMPTY", "labevents": "MISSING", "nonsense": "UNKNOWN"}
    assert {r.passed for r in rows} == {False}
    import hashlib

    ok = [r for r in rows if r.status == "OK"][0]
    with open(ok.file, "rb") as fh:
        assert ok.sha256 == hashlib.sha256(fh.read()).hexdigest()
    assert ok.bytes == os.path.getsize(ok.file)


def test_layer_write_replaces_and_refuses_outside_root(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    path = layers.write_layer(first, root, "silver/t", ["v"])
    assert sorted(spark_rows(layers.read_layer(spark, path))[1]) == [(1, "a"), (2, "b")]
    layers.write_layer(second, root, "silver/t")
    back = layers.read_layer(spark, path)
    assert back.schema == second.schema
    assert spark_rows(back)[1] == [(3, "c")]
    for bad in ("../escape", "/tmp/elsewhere", "silver/../../x", ""):
        with pytest.raises(layers.LayerPathError):
            layers.write_layer(first, root, bad)


def test_typed_csv_binds_by_name_and_fails_on_bad_input(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    good = os.path.join(folder, "patients.csv")
    # Made-up patient rows for the test: reordered header, quoted empty text, NULL and Unicode.
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("gender,subject_id,anchor_age,anchor_year,anchor_year_group,dod\n")
        fh.write('" M",1,40,2150,"",\n')
        fh.write('F,2,,2151,"2008 - 2010",2160-01-01\n')
        fh.write("é,3,7,2152,x,\n")
    df = scan.scan_typed(spark, good, registry.PATIENTS_SCHEMA, "csv")
    rows = sorted((r.subject_id, r.gender, r.anchor_age, r.anchor_year_group) for r in df.collect())
    assert rows == [(1, " M", 40, ""), (2, "F", None, "2008 - 2010"), (3, "é", 7, "x")]
    assert sorted((r.subject_id, r.dod) for r in df.collect())[0] == (1, None)
    missing = os.path.join(folder, "missing.csv")
    with open(missing, "w") as fh:
        fh.write("subject_id,gender\n1,M\n")
    with pytest.raises(scan.SourceSchemaError):
        scan.scan_typed(spark, missing, registry.PATIENTS_SCHEMA, "csv")
    mistyped = os.path.join(folder, "mistyped.csv")
    with open(mistyped, "w") as fh:
        fh.write("subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod\nabc,M,1,2150,,\n")
    with pytest.raises(Exception):
        scan.scan_typed(spark, mistyped, registry.PATIENTS_SCHEMA, "csv").collect()


def test_typed_parquet_refuses_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([("1", "M", 1, 2150, None, None)], "subject_id string, gender string, anchor_age int, anchor_year int, anchor_year_group string, dod string").write.parquet(folder + "/p")
    with pytest.raises(scan.SourceSchemaError):
        scan.scan_typed(spark, folder + "/p", registry.PATIENTS_SCHEMA)


def test_fingerprint_laws(spark, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "patients.parquet"))
    base = quality.fingerprint(df, "p").first()
    shuffled = quality.fingerprint(df.repartition(7).orderBy(F.rand(3)), "p").first()
    assert base.fingerprint == shuffled.fingerprint and len(base.fingerprint) == 64
    extra_copy = quality.fingerprint(df.unionByName(df.limit(1)), "p").first()
    assert extra_copy.fingerprint != base.fingerprint
    blank = df.withColumn("dod", F.when(F.col("dod").isNull(), F.lit("")).otherwise(F.col("dod")))
    assert quality.fingerprint(blank, "p").first().fingerprint != base.fingerprint


def test_medallion_run_profiles_and_rerun(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="medallion-")
    first = pipeline.run_medallion(spark, odd_dir, root)
    second = pipeline.run_medallion(spark, odd_dir, root)

    def key(p):
        return (p["dataset"], p["layer"])

    def strip(rep):
        return sorted((key(p), p["rows"], p["duplicate_rows"]) for p in rep["profiles"])

    assert strip(first) == strip(second)
    assert {key(p) for p in first["profiles"]} == {
        ("patients", "bronze"),
        ("admissions", "bronze"),
        ("patients", "silver"),
        ("admissions", "silver"),
        ("readmission_features", "gold"),
        ("patient_360", "gold"),
    }
    silver = layers.read_layer(spark, f"{root}/silver/admissions")
    assert silver.count() == silver.select("hadm_id").distinct().count()
    assert first["status"] == "SUCCESS"


def test_audit_json_round_trip_and_gate(spark, odd_dir):
    back = pipeline.audit_json(spark, odd_dir)
    assert back.count() == 12
    assert dict(back.dtypes)["failure_percentage"] == "double"
    gate = pipeline.quality_gate(spark, odd_dir).first()
    assert gate.rules == 12 and gate.passed == (gate.failed_rules == 0)


def test_inferred_scan_reports_source_types(spark, odd_dir):
    rows = pipeline.csv_scan_inferred(spark, odd_dir).collect()
    lab = {r.column_name: r.spark_type for r in rows if r.dataset == "labevents"}
    assert lab["charttime"] == "timestamp_ntz" and lab["labevent_id"] == "bigint" and lab["valuenum"] == "double"
    positions = [r.position for r in rows if r.dataset == "labevents"]
    assert sorted(positions) == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    "job,sql",
    [
        (pipeline.csv_scan_typed, pipeline.CSV_SCAN_TYPED_SQL),
        (pipeline.layer_write, pipeline.LAYER_WRITE_SQL),
        (pipeline.layer_scan, pipeline.LAYER_SCAN_SQL),
    ],
)
def test_storage_jobs_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_inferred_scan_matches_sql(spark, odd_dir):
    assert_matches(pipeline.csv_scan_inferred(spark, odd_dir), duck_for(odd_dir), pipeline.CSV_SCAN_INFERRED_SQL)


def test_lineage_stamp_names_and_hashes_the_source(spark, odd_dir):
    import hashlib

    rows = pipeline.lineage_stamp(spark, odd_dir).collect()
    assert len(rows) == duck_for(odd_dir).execute("select count(*) from admissions").fetchone()[0]
    with open(os.path.join(odd_dir, "admissions.parquet"), "rb") as fh:
        digest = hashlib.sha256(fh.read()).hexdigest()
    assert {r._source_file for r in rows} == {"admissions.parquet"}
    assert {r._source_sha256 for r in rows} == {digest}
    assert len({r._pipeline_run_id for r in rows}) == 1 and len({r._ingested_at for r in rows}) == 1


def test_dataset_profile_counts(spark, odd_dir):
    con = duck_for(odd_dir)
    prof = {r.dataset: r for r in pipeline.dataset_profile(spark, odd_dir).collect()}
    for name, spec in registry.registered_datasets().items():
        keys = ",".join(spec.keys)
        rows, distinct = con.execute(f"select count(*), (select count(*) from (select distinct {keys} from {name})) from {name}").fetchone()
        assert prof[name].rows == rows and prof[name].duplicate_rows == rows - distinct
        assert prof[name].source_bytes == os.path.getsize(os.path.join(odd_dir, f"{name}.parquet"))
        assert prof[name].layer == "bronze"


def test_unchanged_sources_are_not_read_again(spark, odd_dir, tmp_path, monkeypatch):
    registered = registry.registered_datasets()
    source = str(tmp_path / "raw")
    spark.read.parquet(os.path.join(odd_dir, "patients.parquet")).write.parquet(os.path.join(source, "patients.parquet"))
    read = []
    whole = manifest.file_digests
    monkeypatch.setattr(manifest, "file_digests", lambda s, files: read.append(len(files)) or whole(s, files))
    first, again = (manifest.source_key(spark, source, registered, ["patients"], "v1") for _ in range(2))
    assert first == again and len(read) == 1
    assert manifest.source_key(spark, source, registered, ["patients"], "v2") != first and len(read) == 1
    spark.read.parquet(os.path.join(odd_dir, "patients.parquet")).limit(1).write.mode("append").parquet(os.path.join(source, "patients.parquet"))
    assert manifest.source_key(spark, source, registered, ["patients"], "v1") != first and len(read) == 2
