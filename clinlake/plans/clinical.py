"""Clinical history jobs: coded diagnoses, features with history, laboratory courses, references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import clean, history
from clinlake.plans.cleaning import CLEAN_CTES, cleaned_tables
from clinlake.plans.cohort import READMISSION_FEATURES_SQL, STAY, readmission_features_table
from clinlake.plans.concurrency import run_all
from clinlake.session import run_folder
from clinlake.sources.layers import write_and_read
from clinlake.sources.registry import registered_datasets
from clinlake.sources.scan import read_table, scan_dataset


def silver_icd_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver and quarantine of both coded datasets; return their Silver rows together."""
    folder = run_folder(spark, "silver_icd_codes")

    def cleaned(name: str) -> DataFrame:
        silver, quarantine = clean.clean_icd_codes(scan_dataset(spark, source_dir, registered_datasets()[name]))
        write_and_read(quarantine, folder, f"quarantine/{name}")
        rows = write_and_read(silver, folder, f"silver/{name}")
        chartdate = F.col("chartdate") if "chartdate" in rows.columns else F.lit(None)
        return rows.select(
            F.lit(name).alias("dataset"), "subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", chartdate.cast("string").alias("chartdate")
        )

    diagnoses, procedures = run_all([lambda: cleaned("diagnoses_icd"), lambda: cleaned("procedures_icd")])
    return diagnoses.unionByName(procedures)


def clinical_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Gold clinical_features: the readmission stays with labs, drugs and diagnoses known in time."""
    folder = run_folder(spark, "clinical_features")
    features = write_and_read(readmission_features_table(spark, source_dir), folder, "gold/readmission_features")
    stays = cleaned_tables(spark, source_dir, ("subject_id",), STAY)["silver_admissions"]
    stays = write_and_read(stays.select("subject_id", "hadm_id", "admittime", "dischtime"), folder, "silver/stays")
    codes, _ = clean.clean_icd_codes(scan_dataset(spark, source_dir, registered_datasets()["diagnoses_icd"]))
    labs, prescriptions = (read_table(spark, source_dir, t) for t in ("labevents", "prescriptions"))
    return write_and_read(history.clinical_features(features, stays, labs, prescriptions, codes), folder, "gold/clinical_features")


def lab_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Gold lab_trends: each patient's course of every laboratory item."""
    trends = history.lab_trends(read_table(spark, source_dir, "labevents"))
    return write_and_read(trends, run_folder(spark, "lab_trends"), "gold/lab_trends")


#: Datasets with the columns in which they refer to Silver patients and admissions.
REFERENCES = {
    "admissions": ("subject_id",),
    "diagnoses_icd": ("subject_id", "hadm_id"),
    "procedures_icd": ("subject_id", "hadm_id"),
    "labevents": ("subject_id", "hadm_id"),
    "prescriptions": ("subject_id", "hadm_id"),
}


def check_references(spark: SparkSession, source_dir: str, folder: str, stop: bool = False) -> DataFrame:
    """One quality result per dataset and reference; the orphan keys are written with their row counts.

    The rows of each key are counted first, so the join with the known keys
    has one row per key, however many rows share it. With ``stop``, a failing
    result raises an error after everything is written.
    """
    tables = cleaned_tables(spark, source_dir, ("subject_id",), ("hadm_id",))
    known = tables["silver_patients"].select(F.lit("subject_id").alias("reference"), F.col("subject_id").alias("key")).unionByName(
        tables["silver_admissions"].select(F.lit("hadm_id").alias("reference"), F.col("hadm_id").alias("key"))
    )
    counts = None
    for dataset, references in REFERENCES.items():
        table = read_table(spark, source_dir, dataset)
        for reference in references:
            keys = table.groupBy(F.col(reference).cast("bigint").alias("key")).agg(F.count("*").alias("rows"))
            keys = keys.select(F.lit(dataset).alias("dataset"), F.lit(reference).alias("reference"), "key", "rows")
            counts = keys if counts is None else counts.unionByName(keys)
    found = counts.join(known.withColumn("found", F.lit(True)), ["reference", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("found").isNull()
    found = write_and_read(found.select("dataset", "reference", "key", "rows", orphan.alias("orphan")), folder, "audit/reference_keys")
    write_and_read(found.where("orphan").select("dataset", "reference", "key", "rows"), folder, "audit/orphan_keys")

    failed = F.when(F.col("orphan"), F.col("rows")).otherwise(0)
    totals = found.groupBy("dataset", "reference").agg(F.sum("rows").alias("checked"), F.sum(failed).alias("failed"), F.count_if("orphan").alias("orphan_keys"))
    rules = spark.createDataFrame([(d, r) for d, refs in REFERENCES.items() for r in refs], "dataset string, reference string")
    checked, failures = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("checked", "failed"))
    results = rules.join(totals, ["dataset", "reference"], "left").select(
        "dataset",
        F.concat(F.lit("REFERENCES("), "reference", F.lit(")")).alias("rule"),
        F.when(failures == 0, "PASS").otherwise("FAIL").alias("status"),
        F.lit("CRITICAL").alias("severity"),
        checked.alias("records_checked"),
        failures.alias("records_failed"),
        F.coalesce("orphan_keys", F.lit(0)).alias("orphan_keys"),
        F.when(checked == 0, 0.0).otherwise(100.0 * failures / checked).alias("failure_percentage"),
    )
    results = write_and_read(results, folder, "audit/references")
    if stop and not results.where("status = 'FAIL'").isEmpty():
        raise ValueError(f"rows refer to unknown patients or admissions; see {folder}/audit/orphan_keys")
    return results


def referential_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether all datasets refer only to patients and admissions in Silver."""
    return check_references(spark, source_dir, run_folder(spark, "referential_checks"))


# --- SQL statements of the same results -------------------------------------------


def _codes_sql(dataset: str, chartdate: str) -> str:
    return f"""
  SELECT '{dataset}' AS dataset, subject_id, hadm_id, seq_num, icd_code, icd_version, {chartdate} AS chartdate FROM (
    SELECT * REPLACE (upper(regexp_replace(icd_code, '[^A-Za-z0-9]', '', 'g')) AS icd_code), row_number() OVER () AS seq FROM {dataset}
  ) WHERE icd_code <> '' QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, seq_num ORDER BY seq DESC) = 1"""


SILVER_ICD_CODES_SQL = f"{_codes_sql('diagnoses_icd', 'CAST(NULL AS VARCHAR)')} UNION ALL {_codes_sql('procedures_icd', 'chartdate')}"

CLINICAL_FEATURES_SQL = f"""
WITH f AS ({READMISSION_FEATURES_SQL}),
stays AS (WITH {CLEAN_CTES} SELECT subject_id, hadm_id, admittime, dischtime FROM silver_admissions),
codes AS ({_codes_sql('diagnoses_icd', 'NULL')})
SELECT subject_id, hadm_id, prediction_cutoff,
  (SELECT count(DISTINCT labevent_id) FROM labevents l WHERE l.hadm_id = f.hadm_id AND storetime <= prediction_cutoff) AS lab_results,
  (SELECT count(DISTINCT labevent_id) FROM labevents l
   WHERE l.hadm_id = f.hadm_id AND storetime <= prediction_cutoff AND flag = 'abnormal') AS abnormal_results,
  (SELECT count(DISTINCT lower(trim(drug))) FROM prescriptions p
   WHERE p.hadm_id = f.hadm_id AND starttime <= prediction_cutoff AND trim(drug) <> '') AS drugs,
  (SELECT count(DISTINCT (coalesce(icd_version, -1), icd_code)) FROM stays s, stays t, codes c
   WHERE s.hadm_id = f.hadm_id AND t.subject_id = s.subject_id AND t.hadm_id <> s.hadm_id
     AND t.dischtime <= s.admittime AND c.hadm_id = t.hadm_id) AS past_diagnoses,
  readmitted_30d
FROM f
"""

LAB_TRENDS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (labevent_id) *, coalesce(lower(trim(valueuom)), '') AS unit FROM labevents
  WHERE valuenum IS NOT NULL AND isfinite(valuenum)
)
SELECT subject_id, itemid, unit, count(*) AS results, count(*) FILTER (flag = 'abnormal') AS abnormal_results,
  min(charttime) AS first_charttime, first(valuenum ORDER BY charttime, labevent_id) AS first_value,
  max(charttime) AS last_charttime, last(valuenum ORDER BY charttime, labevent_id) AS last_value,
  CASE WHEN min(charttime) < max(charttime)
       THEN round(regr_slope(valuenum, date_diff('microsecond', TIMESTAMP '2150-01-01', charttime) / 86400000000.0), 6) END AS slope_per_day
FROM r GROUP BY ALL
"""

REFERENTIAL_CHECKS_SQL = f"WITH {CLEAN_CTES}, checked AS (" + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, 'REFERENCES({reference})' AS rule, count(*) AS records_checked,
    count(*) FILTER (t.{reference} IS NOT NULL AND s.{reference} IS NULL) AS records_failed,
    count(DISTINCT t.{reference}) FILTER (s.{reference} IS NULL) AS orphan_keys
    FROM {dataset} t LEFT JOIN silver_{'patients' if reference == 'subject_id' else 'admissions'} s ON t.{reference} = s.{reference}"""
    for dataset, references in REFERENCES.items()
    for reference in references
) + """)
SELECT dataset, rule, if(records_failed = 0, 'PASS', 'FAIL') AS status, 'CRITICAL' AS severity, records_checked, records_failed,
  orphan_keys, if(records_checked = 0, 0.0, 100.0 * records_failed / records_checked) AS failure_percentage
FROM checked
"""
