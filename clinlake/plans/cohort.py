"""Cohort jobs: readmission features, patient summaries and patient lookups.

Every job reads the raw patients and admissions (and, for lookups, the
search requests), cleans them to Silver and builds its Gold view. Jobs that
the pipeline persists write Gold under a fresh run folder and return it
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import clean, cohort
from clinlake.plans.cleaning import CLEAN_CTES, cleaned_tables, raw_admissions, raw_patients
from clinlake.session import run_folder
from clinlake.sources.layers import write_and_read
from clinlake.sources.scan import read_table


def needs_split(spark: SparkSession, source_dir: str) -> bool:
    """Whether one patient's raw admissions exceed the per-task ordering bound.

    Reads only subject_id from the raw table; raw counts bound Silver counts.
    """
    raw = read_table(spark, source_dir, "admissions").select("subject_id")
    return cohort.largest_patient_group(raw) > cohort.SKEW_GROUP_ROWS


# Silver columns each view needs; only these are read from the sources.
JOIN_PATIENT = ("subject_id", "gender", "anchor_age", "anchor_year")
STAY = ("subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag")
FEATURE_STAY = STAY + ("admission_type", "insurance")
TIMELINE_STAY = STAY + ("admission_type",)


def _silver(
    spark: SparkSession,
    source_dir: str,
    patient_columns: tuple[str, ...] = JOIN_PATIENT,
    admission_columns: tuple[str, ...] = STAY,
) -> tuple[DataFrame, DataFrame]:
    t = cleaned_tables(spark, source_dir, patient_columns, admission_columns)
    return t["silver_patients"], t["silver_admissions"]


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    sp, sa = _silver(spark, source_dir)
    return cohort.admission_patient_join(sa, sp)


def readmission_features_table(spark: SparkSession, source_dir: str, day_mode: str = "calendar") -> DataFrame:
    """The readmission feature table as a lazy plan (nothing written)."""
    sp, sa = _silver(spark, source_dir, JOIN_PATIENT, FEATURE_STAY)
    return cohort.build_readmission_features(sp, sa, day_mode, needs_split(spark, source_dir))


def readmission_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Gold readmission_features (calendar days) and return it."""
    data_root = run_folder(spark, "readmission_features")
    return write_and_read(readmission_features_table(spark, source_dir), data_root, "gold/readmission_features")


def readmission_features_elapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readmission feature table with whole elapsed days instead of dates."""
    return readmission_features_table(spark, source_dir, day_mode="elapsed")


def admission_patient_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver admissions with their Silver patient's gender and anchors."""
    return _joined(spark, source_dir).select(
        "hadm_id", "subject_id", "admittime", "dischtime", "hospital_expire_flag", "gender", "anchor_age", "anchor_year"
    )


def next_admission_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined admission's next stay and calendar-day gap to it."""
    hist = cohort.with_history(_joined(spark, source_dir), split=needs_split(spark, source_dir))
    return hist.select("hadm_id", "subject_id", "next_hadm_id", "days_to_next_admission")


def prior_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joined admission's number of earlier stays of the same patient."""
    hist = cohort.with_history(_joined(spark, source_dir), split=needs_split(spark, source_dir))
    return hist.select("hadm_id", "subject_id", "prior_admissions")


def stay_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of stay, age at admission and cutoff of each joined admission."""
    m = cohort.stay_measures(_joined(spark, source_dir))
    return m.select("hadm_id", "length_of_stay_days", "age_at_admission", "prediction_cutoff")


def readmission_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30-day label of each admission discharged alive."""
    hist = cohort.with_history(_joined(spark, source_dir), split=needs_split(spark, source_dir))
    labelled = hist.withColumn("readmitted_30d", cohort.readmission_label(F.col("days_to_next_admission")))
    return labelled.where(F.col("hospital_expire_flag") != 1).select("hadm_id", "readmitted_30d")


def admission_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient summary over all Silver admissions, orphans included."""
    _, sa = _silver(spark, source_dir, ("subject_id",), STAY)
    return cohort.admission_summary(sa)


def patient_360_table(spark: SparkSession, source_dir: str) -> DataFrame:
    sp, sa = _silver(spark, source_dir, clean.PATIENT_COLUMNS, STAY)
    return cohort.build_patient_360(sp, sa)


def patient_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Gold patient_360 and return it."""
    data_root = run_folder(spark, "patient_360")
    return write_and_read(patient_360_table(spark, source_dir), data_root, "gold/patient_360")


def patient_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up every patient named by a search request in patient_360."""
    requests = read_table(spark, source_dir, "search_requests")
    return cohort.patient_lookup(patient_360_table(spark, source_dir), requests)


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient's Silver stays in time order, numbered from 1."""
    _, sa = _silver(spark, source_dir, ("subject_id",), TIMELINE_STAY)
    return cohort.patient_timeline(sa, needs_split(spark, source_dir))


def patient_list(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` patients of patient_360 by subject_id."""
    return cohort.patient_list(patient_360_table(spark, source_dir), n)


def join_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw patient keys that would multiply admissions in the patient join."""
    return cohort.duplicate_patient_keys(raw_patients(spark, source_dir), raw_admissions(spark, source_dir))


# --- SQL statements of the same results -------------------------------------

COHORT_CTES = f"""{CLEAN_CTES},
joined AS (
  SELECT a.hadm_id, a.subject_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         a.admission_type, a.insurance, p.gender, p.anchor_age, p.anchor_year
  FROM silver_admissions a JOIN silver_patients p USING (subject_id)
),
hist AS (
  SELECT *,
    lead(hadm_id) OVER w AS next_hadm_id,
    CAST(date_diff('day', CAST(dischtime AS DATE), CAST(lead(admittime) OVER w AS DATE)) AS INTEGER)
      AS days_to_next_admission,
    CAST(row_number() OVER w - 1 AS INTEGER) AS prior_admissions,
    CAST(date_diff('day', CAST(admittime AS DATE), CAST(dischtime AS DATE)) AS INTEGER) AS length_of_stay_days,
    CAST(anchor_age + year(admittime) - anchor_year AS INTEGER) AS age_at_admission
  FROM joined
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
),
summary AS (
  SELECT subject_id, count(DISTINCT hadm_id) AS admission_count, min(admittime) AS first_admission_at,
         max(dischtime) AS latest_discharge_at, sum(hospital_expire_flag) AS in_hospital_death_count
  FROM silver_admissions GROUP BY subject_id
),
p360 AS (
  SELECT p.subject_id, p.gender, p.anchor_age, p.anchor_year, p.anchor_year_group, p.dod,
         s.admission_count, s.first_admission_at, s.latest_discharge_at, s.in_hospital_death_count
  FROM silver_patients p LEFT JOIN summary s USING (subject_id)
)"""

READMISSION_FEATURES_SQL = f"""
WITH {COHORT_CTES}
SELECT subject_id, hadm_id, dischtime AS prediction_cutoff, gender, admission_type, insurance,
       age_at_admission, length_of_stay_days, prior_admissions,
       CASE WHEN days_to_next_admission BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmitted_30d,
       days_to_next_admission
FROM hist WHERE hospital_expire_flag <> 1
"""

READMISSION_FEATURES_ELAPSED_SQL = f"""
WITH {COHORT_CTES},
elapsed AS (
  SELECT *,
    CAST(floor((epoch_us(lead(admittime) OVER w) - epoch_us(dischtime)) / 86400000000.0) AS INTEGER) AS gap_e,
    CAST(floor((epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0) AS INTEGER) AS los_e
  FROM joined
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT e.subject_id, e.hadm_id, e.dischtime AS prediction_cutoff, e.gender, e.admission_type, e.insurance,
       h.age_at_admission, e.los_e AS length_of_stay_days, h.prior_admissions,
       CASE WHEN e.gap_e BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmitted_30d,
       e.gap_e AS days_to_next_admission
FROM elapsed e JOIN hist h USING (hadm_id) WHERE e.hospital_expire_flag <> 1
"""

ADMISSION_PATIENT_JOIN_SQL = f"""
WITH {COHORT_CTES}
SELECT hadm_id, subject_id, admittime, dischtime, hospital_expire_flag, gender, anchor_age, anchor_year
FROM joined
"""

NEXT_ADMISSION_GAP_SQL = f"""
WITH {COHORT_CTES}
SELECT hadm_id, subject_id, next_hadm_id, days_to_next_admission FROM hist
"""

PRIOR_ADMISSIONS_SQL = f"""
WITH {COHORT_CTES}
SELECT hadm_id, subject_id, prior_admissions FROM hist
"""

STAY_MEASURES_SQL = f"""
WITH {COHORT_CTES}
SELECT hadm_id, length_of_stay_days, age_at_admission, dischtime AS prediction_cutoff FROM hist
"""

READMISSION_LABEL_SQL = f"""
WITH {COHORT_CTES}
SELECT hadm_id, CASE WHEN days_to_next_admission BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmitted_30d
FROM hist WHERE hospital_expire_flag <> 1
"""

ADMISSION_SUMMARY_SQL = f"""
WITH {COHORT_CTES}
SELECT * FROM summary
"""

PATIENT_360_SQL = f"""
WITH {COHORT_CTES}
SELECT * FROM p360
"""

PATIENT_LOOKUP_SQL = f"""
WITH {COHORT_CTES},
ids AS (SELECT DISTINCT subject_id FROM search_requests WHERE subject_id IS NOT NULL)
SELECT i.subject_id, p.subject_id IS NOT NULL AS found, p.gender, p.anchor_age, p.anchor_year,
       p.anchor_year_group, p.dod, p.admission_count, p.first_admission_at, p.latest_discharge_at,
       p.in_hospital_death_count
FROM ids i LEFT JOIN p360 p ON p.subject_id = i.subject_id
"""

PATIENT_TIMELINE_SQL = f"""
WITH {COHORT_CTES}
SELECT subject_id, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS INTEGER)
         AS position,
       hadm_id, admittime, dischtime, admission_type, hospital_expire_flag
FROM silver_admissions
"""

PATIENT_LIST_SQL = f"""
WITH {COHORT_CTES}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY subject_id) AS INTEGER) AS rank, * FROM p360
) WHERE rank <= 20
"""

JOIN_CARDINALITY_CHECK_SQL = """
WITH dup AS (
  SELECT subject_id, count(*) AS occurrences FROM patients
  WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1
),
adm AS (SELECT subject_id, count(*) AS n FROM admissions WHERE subject_id IS NOT NULL GROUP BY subject_id)
SELECT d.subject_id, d.occurrences, coalesce(a.n, 0) AS affected_admissions
FROM dup d LEFT JOIN adm a USING (subject_id)
"""
