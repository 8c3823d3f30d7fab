"""Cleaning jobs: raw patients and admissions to Silver and quarantine.

Each job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame. Jobs that the pipeline persists write their tables
under a fresh run folder in the shared root and return them read back.

The ``*_SQL`` constants state the same results in plain SQL over tables
named like the sources; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import clean
from clinlake.session import run_folder
from clinlake.sources.layers import write_and_read
from clinlake.sources.registry import registered_datasets
from clinlake.sources.scan import scan_dataset


def raw_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw patients with their fixed schema and source position."""
    return scan_dataset(spark, source_dir, registered_datasets()["patients"])


def raw_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw admissions with their fixed schema and source position."""
    return scan_dataset(spark, source_dir, registered_datasets()["admissions"])


def cleaned_tables(
    spark: SparkSession,
    source_dir: str,
    patient_columns: tuple[str, ...] = clean.PATIENT_COLUMNS,
    admission_columns: tuple[str, ...] = clean.ADMISSION_COLUMNS,
) -> dict[str, DataFrame]:
    """Silver (with the requested columns) and quarantine for both datasets, as lazy plans."""
    sp, qp = clean.clean_patients(raw_patients(spark, source_dir), patient_columns)
    sa, qa = clean.clean_admissions(raw_admissions(spark, source_dir), admission_columns)
    return {
        "silver_patients": sp,
        "patient_quarantine": qp,
        "silver_admissions": sa,
        "admission_quarantine": qa,
    }


def write_silver(spark: SparkSession, source_dir: str, data_root: str) -> dict[str, DataFrame]:
    """Write Silver and quarantine tables for both datasets; return them read back."""
    tables = cleaned_tables(spark, source_dir)
    return {
        "silver_patients": write_and_read(tables["silver_patients"], data_root, "silver/patients"),
        "patient_quarantine": write_and_read(tables["patient_quarantine"], data_root, "quarantine/patients"),
        "silver_admissions": write_and_read(tables["silver_admissions"], data_root, "silver/admissions"),
        "admission_quarantine": write_and_read(tables["admission_quarantine"], data_root, "quarantine/admissions"),
    }


def timestamp_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw admission row with its five time columns parsed (bad text to NULL)."""
    parsed = clean.normalize_admission_times(raw_admissions(spark, source_dir))
    return parsed.select("hadm_id", "admittime", "dischtime", "deathtime", "edregtime", "edouttime")


def patient_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw patient row marked valid or invalid under the domain rules."""
    marked = clean.mark_patients(raw_patients(spark, source_dir))
    return marked.select("subject_id", "gender", "anchor_age", "anchor_year", "valid", "reason")


def admission_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw admission row marked valid or invalid under the domain rules."""
    marked = clean.mark_admissions(raw_admissions(spark, source_dir))
    return marked.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag", "valid", "reason"
    )


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hadm_id among valid rows: copies, losers and the kept row's fields."""
    return clean.admission_duplicates(raw_admissions(spark, source_dir))


def silver_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver patients and their quarantine; return Silver."""
    return write_silver_patients(spark, source_dir, run_folder(spark, "silver_patients"))


def write_silver_patients(spark: SparkSession, source_dir: str, data_root: str) -> DataFrame:
    sp, qp = clean.clean_patients(raw_patients(spark, source_dir))
    write_and_read(qp, data_root, "quarantine/patients")
    return write_and_read(sp, data_root, "silver/patients")


def silver_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver admissions and their quarantine; return Silver."""
    data_root = run_folder(spark, "silver_admissions")
    sa, qa = clean.clean_admissions(raw_admissions(spark, source_dir))
    write_and_read(qa, data_root, "quarantine/admissions")
    return write_and_read(sa, data_root, "silver/admissions")


def quarantine_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rejected raw rows of both datasets with their reasons."""
    t = cleaned_tables(spark, source_dir)
    return clean.quarantine_union(t["patient_quarantine"], t["admission_quarantine"])


def bronze_silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row conservation per dataset, from written Silver and quarantine tables."""
    data_root = run_folder(spark, "reconciliation")
    t = write_silver(spark, source_dir, data_root)
    p = clean.reconciliation(
        "patients", raw_patients(spark, source_dir), t["silver_patients"], t["patient_quarantine"]
    )
    a = clean.reconciliation(
        "admissions", raw_admissions(spark, source_dir), t["silver_admissions"], t["admission_quarantine"]
    )
    return p.unionByName(a)


# --- SQL statements of the same results -------------------------------------

# A time is valid only as 'yyyy-MM-dd HH:mm:ss' with a space or 'T' separator.
_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


def _ts(c: str) -> str:
    return _TS.format(c=c)


PATIENT_VALIDATE_SQL = """
SELECT subject_id, gender, anchor_age, anchor_year,
       coalesce(subject_id IS NOT NULL AND anchor_year IS NOT NULL AND gender IN ('M', 'F')
                AND anchor_age BETWEEN 0 AND 120, false) AS valid,
       CASE WHEN coalesce(subject_id IS NOT NULL AND anchor_year IS NOT NULL AND gender IN ('M', 'F')
                AND anchor_age BETWEEN 0 AND 120, false) THEN NULL ELSE 'INVALID_PATIENT_DOMAIN' END AS reason
FROM patients
"""

TIMESTAMP_NORMALIZE_SQL = f"""
SELECT hadm_id, {_ts('admittime')} AS admittime, {_ts('dischtime')} AS dischtime,
       {_ts('deathtime')} AS deathtime, {_ts('edregtime')} AS edregtime, {_ts('edouttime')} AS edouttime
FROM admissions
"""

# Shared steps: source order, parsing, validity and the latest valid row per key.
CLEAN_CTES = f"""
p_raw AS (
  SELECT *, row_number() OVER () AS seq FROM patients
),
p_marked AS (
  SELECT *, coalesce(subject_id IS NOT NULL AND anchor_year IS NOT NULL AND gender IN ('M', 'F')
                     AND anchor_age BETWEEN 0 AND 120, false) AS valid
  FROM p_raw
),
p_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY seq DESC) AS rn
  FROM p_marked WHERE valid
),
silver_patients AS (
  SELECT subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod FROM p_ranked WHERE rn = 1
),
a_raw AS (
  SELECT subject_id, hadm_id, {_ts('admittime')} AS admittime, {_ts('dischtime')} AS dischtime,
         {_ts('deathtime')} AS deathtime, admission_type, admit_provider_id, admission_location,
         discharge_location, insurance, language, marital_status, race,
         {_ts('edregtime')} AS edregtime, {_ts('edouttime')} AS edouttime, hospital_expire_flag,
         row_number() OVER () AS seq
  FROM admissions
),
a_marked AS (
  SELECT *, coalesce(subject_id IS NOT NULL AND hadm_id IS NOT NULL AND admittime IS NOT NULL
                     AND dischtime IS NOT NULL AND dischtime >= admittime
                     AND hospital_expire_flag IN (0, 1), false) AS valid
  FROM a_raw
),
a_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY hadm_id) AS copies
  FROM a_marked WHERE valid
),
silver_admissions AS (
  SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admit_provider_id,
         admission_location, discharge_location, insurance, language, marital_status, race,
         edregtime, edouttime, hospital_expire_flag
  FROM a_ranked WHERE rn = 1
)"""

ADMISSION_VALIDATE_SQL = f"""
WITH {CLEAN_CTES}
SELECT subject_id, hadm_id, admittime, dischtime, hospital_expire_flag, valid,
       CASE WHEN valid THEN NULL ELSE 'INVALID_ADMISSION_DOMAIN' END AS reason
FROM a_marked
"""

DEDUP_LATEST_SQL = f"""
WITH {CLEAN_CTES}
SELECT hadm_id, copies, copies - 1 AS losers, insurance, discharge_location
FROM a_ranked WHERE rn = 1
"""

SILVER_PATIENTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT * FROM silver_patients
"""

SILVER_ADMISSIONS_SQL = f"""
WITH {CLEAN_CTES}
SELECT * FROM silver_admissions
"""

QUARANTINE_UNION_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'patients' AS dataset, subject_id, CAST(NULL AS BIGINT) AS hadm_id, 'INVALID_PATIENT_DOMAIN' AS reason
FROM p_marked WHERE NOT valid
UNION ALL
SELECT 'patients', subject_id, NULL, 'DUPLICATE_SUBJECT_ID' FROM p_ranked WHERE rn > 1
UNION ALL
SELECT 'admissions', subject_id, hadm_id, 'INVALID_ADMISSION_DOMAIN' FROM a_marked WHERE NOT valid
UNION ALL
SELECT 'admissions', subject_id, hadm_id, 'DUPLICATE_HADM_ID' FROM a_ranked WHERE rn > 1
"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH {CLEAN_CTES},
counts AS (
  SELECT 'patients' AS dataset, (SELECT count(*) FROM patients) AS bronze_rows,
         (SELECT count(*) FROM silver_patients) AS silver_rows,
         (SELECT count(*) FROM p_marked WHERE NOT valid) AS invalid_rows,
         (SELECT count(*) FROM p_ranked WHERE rn > 1) AS duplicate_rows
  UNION ALL
  SELECT 'admissions', (SELECT count(*) FROM admissions), (SELECT count(*) FROM silver_admissions),
         (SELECT count(*) FROM a_marked WHERE NOT valid), (SELECT count(*) FROM a_ranked WHERE rn > 1)
)
SELECT dataset, bronze_rows, silver_rows, invalid_rows, duplicate_rows,
       bronze_rows = silver_rows + invalid_rows + duplicate_rows AS balanced
FROM counts
"""
