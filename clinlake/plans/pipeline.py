"""Ingest and pipeline jobs: Bronze ingest, quality runs, profiles and the medallion run.

Bronze rows are the source rows unchanged plus lineage: ingest instant,
source file name and SHA-256, run id and the row's position in its file.
Every Bronze table is written atomically (see ``clinlake.sources.layers``)
while its rows are counted in the same pass (``DataFrame.observe``), and
each dataset's ingest is tracked in an append-only run ledger.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators import clean, cohort, quality
from clinlake.plans.concurrency import run_all
from clinlake.session import new_run_id, run_folder
from clinlake.sources.audit import (
    RunLedger,
    read_quality_results,
    read_run_reports,
    utc_now,
    write_quality_results,
    write_run_report,
)
from clinlake.sources.layers import Release, read_layer, write_and_read, write_layer
from clinlake.sources.manifest import MANIFEST_SCHEMA, list_source_files, source_manifest as build_manifest
from clinlake.sources.registry import DatasetSpec, registered_datasets, source_path
from clinlake.plans.cleaning import CLEAN_CTES
from clinlake.sources.scan import POSITION_COLUMNS, scan_dataset, scan_inferred, source_columns, scan_typed

LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "_source_sha256", "_pipeline_run_id", "_source_path", "_source_seq")
_BROADCAST_FILE_LIMIT = 50_000

INGEST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("records_processed", T.LongType()),
    ]
)


def stamp_lineage(scanned: DataFrame, manifest: DataFrame, run_id: str, ingested_at: dt.datetime, n_files: int) -> DataFrame:
    """Add the Bronze lineage columns to scanned rows.

    The file checksums come from the manifest, one row per source file; it
    is broadcast when the file count is within a fixed bound, else joined.
    """
    sums = manifest.where(F.col("file").isNotNull()).select(
        F.col("file").alias("_source_path"), F.col("sha256").alias("_source_sha256")
    )
    side = F.broadcast(sums) if n_files <= _BROADCAST_FILE_LIMIT else sums
    data_cols = [c for c in scanned.columns if c not in POSITION_COLUMNS]
    stamped = scanned.join(side, "_source_path", "left").withColumns(
        {
            "_ingested_at": F.lit(ingested_at).cast("timestamp"),
            "_pipeline_run_id": F.lit(run_id),
        }
    )
    return stamped.select(*data_cols, *LINEAGE_COLUMNS)


def ingest_dataset(
    spark: SparkSession,
    source_root: str,
    data_root: str,
    spec: DatasetSpec,
    pipeline_run_id: str,
    ingested_at: dt.datetime,
    ledger: RunLedger,
    manifest: DataFrame,
    n_files: int,
) -> tuple[str, str, list[str], int]:
    """Load one registered dataset into Bronze and record the run in the ledger.

    Returns (dataset, status, missing_columns, records_processed). Every
    missing required column is reported at once; a FAILED dataset commits
    no Bronze table. ``manifest`` holds the checksums of the source files.
    """
    run_id = new_run_id()
    name = f"bronze_ingestion_{spec.name}"
    started = ledger.start(run_id, name, {"dataset": spec.name, "pipeline_run_id": pipeline_run_id})
    path = source_path(source_root, spec)
    have = set(source_columns(spark, path, spec.source_format).fieldNames()) if n_files else set()
    missing = [c for c in spec.required if c not in have]
    if missing:
        ledger.finish(run_id, name, started, "FAILED", 0, metadata={"missing_columns": missing})
        return spec.name, "FAILED", missing, 0
    try:
        scanned = scan_dataset(spark, source_root, spec)
        bronze = stamp_lineage(scanned, manifest.where(F.col("dataset") == spec.name), pipeline_run_id, ingested_at, n_files)
        obs = Observation(f"bronze_{spec.name}_{run_id}")
        counted = bronze.observe(obs, F.count(F.lit(1)).alias("rows"))
        write_layer(counted, data_root, spec.bronze, spec.partition_columns)
        rows = int(obs.get["rows"])
    except Exception as error:  # one dataset's failure leaves the others' results standing
        ledger.finish(run_id, name, started, "FAILED", 0, metadata={"error": str(error)[:2000]})
        return spec.name, "FAILED", [], 0
    ledger.finish(run_id, name, started, "SUCCESS", rows)
    return spec.name, "SUCCESS", [], rows


def collected_manifest(
    spark: SparkSession, source_root: str, registry: dict[str, DatasetSpec], names
) -> tuple[DataFrame, dict[str, int]]:
    """The manifest of ``names`` computed once, as a small frame, and the file count per dataset.

    It holds one row per source file - metadata the driver already has from
    listing the files.
    """
    rows = build_manifest(spark, source_root, registry, list(names)).collect()
    counts: dict[str, int] = {}
    for r in rows:
        if r["file"] is not None:
            counts[r["dataset"]] = counts.get(r["dataset"], 0) + 1
    return spark.createDataFrame(rows, MANIFEST_SCHEMA), counts


def ingest_registered(
    spark: SparkSession,
    source_root: str,
    data_root: str,
    datasets: Sequence[str] | None = None,
    registry: dict[str, DatasetSpec] | None = None,
) -> tuple[DataFrame, str]:
    """Ingest the registered datasets into Bronze; returns (results, pipeline run id)."""
    registry = registry or registered_datasets()
    names = list(datasets or registry)
    run_id = new_run_id()
    ingested_at = utc_now()
    ledger = RunLedger(spark, f"{data_root}/_ledger/pipeline_runs")
    manifest, counts = collected_manifest(spark, source_root, registry, [n for n in names if n in registry])
    results = run_all(
        [
            (lambda n=n: ingest_dataset(
                spark, source_root, data_root, registry[n], run_id, ingested_at, ledger, manifest, counts.get(n, 0)
            ))
            for n in names
        ]
    )
    return spark.createDataFrame(results, INGEST_RESULT_SCHEMA), run_id


def failed_datasets(results: DataFrame) -> list[str]:
    """Names of the datasets whose ingest failed; ``results`` has one row per dataset."""
    return sorted(r["dataset"] for r in results.where("status != 'SUCCESS'").collect())


def _require_ingested(results: DataFrame) -> None:
    failed = failed_datasets(results)
    if failed:
        raise RuntimeError(f"ingest failed for {', '.join(failed)}; the run ledger has the reasons")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all six registered datasets into Bronze; one result row per dataset."""
    results, _ = ingest_registered(spark, source_dir, run_folder(spark, "bronze_ingest"))
    return results


def run_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all registered datasets, then show each ingest run's latest state."""
    data_root = run_folder(spark, "run_ledger")
    ingest_registered(spark, source_dir, data_root)
    return RunLedger(spark, f"{data_root}/_ledger/pipeline_runs").current()


def _bronze_tables(spark: SparkSession, data_root: str, registry: dict[str, DatasetSpec]) -> dict[str, DataFrame]:
    return {n: read_layer(spark, f"{data_root}/{s.bronze}") for n, s in registry.items()}


def key_quality_run(
    spark: SparkSession, source_dir: str, data_root: str, stop_on_failure: bool = False
) -> tuple[DataFrame, str]:
    """Ingest the six datasets and run NOT_NULL and UNIQUE on each Bronze key.

    Results are written as JSON tagged by the run id and returned read back.
    With ``stop_on_failure`` a failing gate raises after the results are
    written.
    """
    registry = registered_datasets()
    ingested, run_id = ingest_registered(spark, source_dir, data_root)
    _require_ingested(ingested)
    executed_at = utc_now()
    parts = [
        quality.key_rule_results(df, name, registry[name].keys, run_id, executed_at)
        for name, df in _bronze_tables(spark, data_root, registry).items()
    ]
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    write_quality_results(results, f"{data_root}/audit")
    stored = read_quality_results(spark, f"{data_root}/audit", run_id)
    if stop_on_failure:
        gate = quality.quality_gate(stored).first()
        if gate is not None and not gate["passed"]:
            raise RuntimeError(f"quality gate failed for run {run_id}: {gate['failed_rules']} rule(s)")
    return stored, run_id


def registered_key_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key rules on every registered Bronze table, written and read back."""
    results, _ = key_quality_run(spark, source_dir, run_folder(spark, "registered_key_quality"))
    return results


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the key-quality run passes: every one of its rules passes."""
    results, _ = key_quality_run(spark, source_dir, run_folder(spark, "quality_gate"))
    return quality.quality_gate(results)


def _raw_rule(spark: SparkSession, source_dir: str, rule: str) -> DataFrame:
    registry = registered_datasets()
    run_id = new_run_id()
    executed_at = utc_now()
    parts = []
    for name, spec in registry.items():
        raw = scan_dataset(spark, source_dir, spec)
        parts.append(quality.key_rule_results(raw, name, spec.keys, run_id, executed_at, rules=(rule,)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT_NULL on each registered dataset's key, over the raw rows."""
    return _raw_rule(spark, source_dir, "NOT_NULL")


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """UNIQUE on each registered dataset's key, over the raw rows."""
    return _raw_rule(spark, source_dir, "UNIQUE")


def _source_bytes(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> int | None:
    files = list_source_files(spark, source_path(source_dir, spec))
    return None if files is None else sum(size for _, size in files)


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze profile of each registered dataset: rows, columns, duplicates, bytes."""
    data_root = run_folder(spark, "dataset_profile")
    ingested, _ = ingest_registered(spark, source_dir, data_root)
    _require_ingested(ingested)
    return bronze_profiles(spark, source_dir, data_root)


def bronze_profiles(spark: SparkSession, source_dir: str, data_root: str) -> DataFrame:
    """Profiles of the Bronze tables under ``data_root``."""
    registry = registered_datasets()
    parts = [
        quality.profile(df, name, "bronze", registry[name].keys, _source_bytes(spark, source_dir, registry[name]))
        for name, df in _bronze_tables(spark, data_root, registry).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content fingerprint of each registered dataset's raw rows."""
    parts = []
    for name, spec in registered_datasets().items():
        raw = scan_dataset(spark, source_dir, spec)
        parts.append(quality.fingerprint(raw.drop(*POSITION_COLUMNS), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and SHA-256 of every registered source file, all problems together."""
    registry = registered_datasets()
    return build_manifest(spark, source_dir, registry, list(registry))


def lineage_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw admissions with the four lineage columns of one run."""
    spec = registered_datasets()["admissions"]
    files = list_source_files(spark, source_path(source_dir, spec)) or []
    manifest = build_manifest(spark, source_dir, {spec.name: spec}, [spec.name])
    stamped = stamp_lineage(scan_dataset(spark, source_dir, spec), manifest, new_run_id(), utc_now(), len(files))
    return stamped.select("subject_id", "hadm_id", "_ingested_at", "_source_file", "_source_sha256", "_pipeline_run_id")


def csv_scan_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions read with their fixed schema, columns bound by name.

    The patients source is read the same way, so a malformed source of
    either fails the job. Hashing every value makes the scan parse them all.
    """
    registry = registered_datasets()
    spec = registry["patients"]
    patients = scan_typed(spark, source_path(source_dir, spec), spec.fixed_schema, spec.source_format)
    patients.agg(F.max(F.xxhash64(*spec.fixed_schema.fieldNames()))).collect()
    spec = registry["admissions"]
    typed = scan_typed(spark, source_path(source_dir, spec), spec.fixed_schema, spec.source_format)
    return typed.drop(*POSITION_COLUMNS)


_INFERRED = ("diagnoses_icd", "procedures_icd", "labevents", "prescriptions")


def csv_scan_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four inferred datasets: each source column's position, name, type and row count."""
    registry = registered_datasets()
    described = []
    counts = None
    for name in _INFERRED:
        spec = registry[name]
        df = scan_inferred(spark, source_path(source_dir, spec), spec.source_format).drop(*POSITION_COLUMNS)
        for i, f in enumerate(df.schema.fields, start=1):
            described.append((name, i, f.name, f.dataType.simpleString()))
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    columns = spark.createDataFrame(described, "dataset string, position int, column_name string, spark_type string")
    # Both sides hold one row per dataset or source column: bounded by the schema.
    return columns.join(F.broadcast(counts), "dataset", "inner").select(
        "dataset", "position", "column_name", "spark_type", "rows"
    )


def layer_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver admissions to its layer target and return it read back."""
    from clinlake.plans.cleaning import raw_admissions

    data_root = run_folder(spark, "layer_write")
    cols = ("subject_id", "hadm_id", "admittime", "dischtime", "admission_type", "insurance", "hospital_expire_flag")
    silver, _ = clean.clean_admissions(raw_admissions(spark, source_dir), cols)
    return write_and_read(silver.select(*cols), data_root, "silver/admissions")


def layer_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read written Silver admissions only for the patients named by search requests."""
    from clinlake.plans.cleaning import raw_admissions
    from clinlake.sources.scan import read_table

    data_root = run_folder(spark, "layer_scan")
    silver, _ = clean.clean_admissions(raw_admissions(spark, source_dir))
    path = write_layer(silver, data_root, "silver/admissions")
    ids = read_table(spark, source_dir, "search_requests").where(F.col("subject_id").isNotNull()).select("subject_id")
    return scan_for_patients(read_layer(spark, path), ids)


def scan_for_patients(layer: DataFrame, ids: DataFrame | None) -> DataFrame:
    """A layer's admissions for the requested patients (all when ``ids`` is None)."""
    cols = ("subject_id", "hadm_id", "admittime", "dischtime", "admission_type")
    if ids is None:
        return layer.select(*cols)
    return layer.join(ids.distinct(), "subject_id", "left_semi").select(*cols)


def audit_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality results and a run report written as JSON, results read back typed."""
    data_root = run_folder(spark, "audit_json")
    started = utc_now()
    t0 = time.monotonic()
    results, run_id = key_quality_run(spark, source_dir, data_root)
    gate = quality.quality_gate(results).first()
    report = {
        "run_id": run_id,
        "status": "SUCCESS" if gate is None or gate["passed"] else "FAILED",
        "started_at": started,
        "completed_at": utc_now(),
        "duration_seconds": time.monotonic() - t0,
        "profiles": [r.asDict() for r in bronze_profiles(spark, source_dir, data_root).collect()],
    }
    write_run_report(spark, report, f"{data_root}/audit")
    return read_quality_results(spark, f"{data_root}/audit", run_id)


# --- the medallion run --------------------------------------------------------

MEDALLION_PROFILE_SCHEMA = T.StructType(list(quality.PROFILE_SCHEMA.fields) + [T.StructField("status", T.StringType())])


def run_medallion(
    spark: SparkSession, source_dir: str, data_root: str, registry: dict[str, DatasetSpec] | None = None
) -> dict:
    """Raw patients and admissions to Bronze, Silver, quarantine and Gold.

    Writes every table under ``data_root`` (replacing earlier contents), runs
    NOT_NULL and UNIQUE on both Silver keys, profiles the six tables and
    writes the run report as JSON. Returns the report as a dict.

    If a dataset cannot be ingested the run stops and the report says FAILED.
    An error in a later step is reported the same way and raised. Silver,
    quarantine and Gold are published together, so until then they all stay
    as they were.
    """
    registry = registry or registered_datasets()
    started, t0 = utc_now(), time.monotonic()

    def report(status: str, profiles: list[dict]) -> dict:
        written = {
            "run_id": run_id,
            "status": status,
            "started_at": started,
            "completed_at": utc_now(),
            "duration_seconds": time.monotonic() - t0,
            "profiles": profiles,
        }
        write_run_report(spark, written, f"{data_root}/audit")
        return written

    ingested, run_id = ingest_registered(spark, source_dir, data_root, ["patients", "admissions"], registry)
    if failed_datasets(ingested):
        return report("FAILED", [])
    try:
        profiles = _build_layers(spark, source_dir, data_root, registry, run_id)
    except Exception:
        report("FAILED", [])
        raise
    return report("SUCCESS", profiles)


def _build_layers(spark: SparkSession, source_dir: str, data_root: str, registry: dict[str, DatasetSpec], run_id: str) -> list[dict]:
    """Silver, quarantine, Gold and quality results from ingested Bronze; returns the tables' profiles."""
    bronze_p = read_layer(spark, f"{data_root}/{registry['patients'].bronze}")
    bronze_a = read_layer(spark, f"{data_root}/{registry['admissions'].bronze}")
    sp, qp = clean.clean_patients(bronze_p)
    sa, qa = clean.clean_admissions(bronze_a)
    release = Release(spark, data_root)
    sp, sa, _, _ = run_all(
        [
            lambda: release.write(sp, "silver/patients"),
            lambda: release.write(sa, "silver/admissions"),
            lambda: release.write(qp, "quarantine/patients"),
            lambda: release.write(qa, "quarantine/admissions"),
        ]
    )
    split = cohort.largest_patient_group(sa.select("subject_id")) > cohort.SKEW_GROUP_ROWS
    features, p360 = run_all(
        [
            lambda: release.write(cohort.build_readmission_features(sp, sa, split=split), "gold/readmission_features"),
            lambda: release.write(cohort.build_patient_360(sp, sa), "gold/patient_360"),
        ]
    )
    release.publish()
    executed_at = utc_now()
    results = quality.key_rule_results(sp, "patients", ["subject_id"], run_id, executed_at).unionByName(
        quality.key_rule_results(sa, "admissions", ["hadm_id"], run_id, executed_at)
    )
    sizes = {n: _source_bytes(spark, source_dir, registry[n]) for n in ("patients", "admissions")}
    profiles = (
        quality.profile(bronze_p, "patients", "bronze", ["subject_id"], sizes["patients"])
        .unionByName(quality.profile(bronze_a, "admissions", "bronze", ["hadm_id"], sizes["admissions"]))
        .unionByName(quality.profile(sp, "patients", "silver", ["subject_id"]))
        .unionByName(quality.profile(sa, "admissions", "silver", ["hadm_id"]))
        .unionByName(quality.profile(features, "readmission_features", "gold", ["hadm_id"]))
        .unionByName(quality.profile(p360, "patient_360", "gold", ["subject_id"]))
    )
    _, profile_rows = run_all(
        [
            lambda: write_quality_results(results, f"{data_root}/audit"),
            lambda: [r.asDict() for r in profiles.collect()],
        ]
    )
    return profile_rows


def medallion_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the medallion pipeline; one profile row per (dataset, layer) with the run status.

    A failed run has one row, with nothing but its status.
    """
    data_root = run_folder(spark, "medallion_run")
    run_medallion(spark, source_dir, data_root)
    reports = read_run_reports(spark, f"{data_root}/audit")
    return reports.select("status", F.explode_outer("profiles").alias("p")).select(
        "p.dataset", "p.layer", "p.rows", "p.columns", "p.duplicate_rows", "p.source_bytes", "status"
    )


# --- SQL statements of the same results -------------------------------------

_KEYS = {
    "patients": ["subject_id"],
    "admissions": ["hadm_id"],
    "diagnoses_icd": ["subject_id", "hadm_id", "seq_num"],
    "procedures_icd": ["subject_id", "hadm_id", "seq_num"],
    "labevents": ["labevent_id"],
    "prescriptions": ["subject_id", "hadm_id"],
}


def _rule_sql(rule: str) -> str:
    parts = []
    for name, keys in _KEYS.items():
        k = ",".join(keys)
        if rule == "NOT_NULL":
            failed = f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in keys)})"
        else:
            failed = f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name}))"
        parts.append(
            f"SELECT '{name}' AS dataset, '{rule}({k})' AS rule, count(*) AS records_checked, "
            f"{failed} AS records_failed FROM {name}"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS (
{body}
)
SELECT dataset, rule, CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       'CRITICAL' AS severity, records_checked, records_failed,
       CASE WHEN records_checked = 0 THEN 0.0 ELSE 100.0 * records_failed / records_checked END
         AS failure_percentage
FROM r
"""


DQ_NOT_NULL_SQL = _rule_sql("NOT_NULL")
DQ_UNIQUE_SQL = _rule_sql("UNIQUE")

CSV_SCAN_TYPED_SQL = """
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admit_provider_id,
       admission_location, discharge_location, insurance, language, marital_status, race,
       edregtime, edouttime, hospital_expire_flag
FROM admissions
"""

LAYER_WRITE_SQL = f"""
WITH {CLEAN_CTES}
SELECT subject_id, hadm_id, admittime, dischtime, admission_type, insurance, hospital_expire_flag
FROM silver_admissions
"""

LAYER_SCAN_SQL = f"""
WITH {CLEAN_CTES}
SELECT subject_id, hadm_id, admittime, dischtime, admission_type
FROM silver_admissions
WHERE subject_id IN (SELECT subject_id FROM search_requests WHERE subject_id IS NOT NULL)
"""

# Spark SQL names of the column types the four inferred datasets carry.
CSV_SCAN_INFERRED_SQL = """
WITH cols AS (
  SELECT table_name AS dataset, CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns
  WHERE table_name IN ('diagnoses_icd', 'procedures_icd', 'labevents', 'prescriptions')
),
counts AS (
  SELECT 'diagnoses_icd' AS dataset, count(*) AS rows FROM diagnoses_icd
  UNION ALL SELECT 'procedures_icd', count(*) FROM procedures_icd
  UNION ALL SELECT 'labevents', count(*) FROM labevents
  UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
)
SELECT dataset, position, column_name, spark_type, rows FROM cols JOIN counts USING (dataset)
"""
