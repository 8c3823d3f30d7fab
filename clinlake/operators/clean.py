"""Bronze to Silver: validate, deduplicate, quarantine.

Each raw row lands in exactly one of Silver or quarantine. Rows are
validated first; among valid rows sharing a key, the one ingested latest
wins, and within one ingest the last in source order (file path, then row
position). Invalid rows are quarantined with ``INVALID_*``; valid losers with
``DUPLICATE_*``.

Deduplication is skew-safe: the winner of each key is found with a
``max_by`` aggregate, which Spark combines map-side before the shuffle, so a
key holding a third of all rows costs one partial row per task. Losers are
then the valid rows whose row identity (file, position) is not a winner's -
a join on a unique key, which cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.timestamps import ADMISSION_TIME_COLUMNS, parse_local_datetime

PATIENT_COLUMNS = ("subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "dod")
ADMISSION_COLUMNS = (
    "subject_id",
    "hadm_id",
    "admittime",
    "dischtime",
    "deathtime",
    "admission_type",
    "admit_provider_id",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "race",
    "edregtime",
    "edouttime",
    "hospital_expire_flag",
)

INVALID_PATIENT = "INVALID_PATIENT_DOMAIN"
DUPLICATE_PATIENT = "DUPLICATE_SUBJECT_ID"
INVALID_ADMISSION = "INVALID_ADMISSION_DOMAIN"
DUPLICATE_ADMISSION = "DUPLICATE_HADM_ID"
INVALID_ICD_CODE = "INVALID_ICD_CODE"
DUPLICATE_KEY = "DUPLICATE_KEY"

# The full path: files in different folders may share a base name.
_ROW_ID = ("_source_path", "_source_seq")


def _null_safe_true(cond: Column) -> Column:
    """A condition where unknown counts as false."""
    return F.coalesce(cond, F.lit(False))


def patient_valid(min_age: int = 0, max_age: int = 120, genders: tuple[str, ...] = ("M", "F")) -> Column:
    """Patient domain rule: ids and year present, exact gender code, age in range."""
    return _null_safe_true(
        F.col("subject_id").isNotNull()
        & F.col("anchor_year").isNotNull()
        & F.col("gender").isin(*genders)
        & F.col("anchor_age").between(min_age, max_age)
    )


def admission_valid() -> Column:
    """Admission domain rule over parsed times: ids, both stay times, order, flag 0/1."""
    return _null_safe_true(
        F.col("subject_id").isNotNull()
        & F.col("hadm_id").isNotNull()
        & F.col("admittime").isNotNull()
        & F.col("dischtime").isNotNull()
        & (F.col("dischtime") >= F.col("admittime"))
        & F.col("hospital_expire_flag").isin(0, 1)
    )


def normalize_admission_times(df: DataFrame) -> DataFrame:
    """Parse the five admission time columns from text; bad text becomes NULL."""
    return df.withColumns({c: parse_local_datetime(c) for c in ADMISSION_TIME_COLUMNS})


def mark_patients(raw: DataFrame) -> DataFrame:
    """Every raw patient row with ``valid`` and ``reason``."""
    valid = patient_valid()
    return raw.withColumns({"valid": valid, "reason": F.when(~valid, F.lit(INVALID_PATIENT))})


def mark_admissions(raw: DataFrame) -> DataFrame:
    """Every raw admission row, times parsed, with ``valid`` and ``reason``."""
    parsed = normalize_admission_times(raw)
    valid = admission_valid()
    return parsed.withColumns({"valid": valid, "reason": F.when(~valid, F.lit(INVALID_ADMISSION))})


def _order_struct(df: DataFrame) -> Column:
    """Latest ingest first, then last in source order."""
    ingested = F.col("_ingested_at") if "_ingested_at" in df.columns else F.lit(None).cast("timestamp")
    return F.struct(ingested.alias("i"), F.col("_source_path").alias("f"), F.col("_source_seq").alias("s"))


def latest_per_key(valid: DataFrame, key: str | tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """One row per key (one or more columns): the latest valid row, plus how many valid rows shared it.

    Output: the ``columns``, the winner's ``_source_path`` and ``_source_seq``
    and ``copies``. A ``max_by`` aggregate (partial before the shuffle), so hot
    keys do not concentrate rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in columns if c not in keys] + list(_ROW_ID)
    if "_ingested_at" in valid.columns:
        carried.append("_ingested_at")
    payload = F.struct(*[F.col(c) for c in carried])
    agg = valid.groupBy(*keys).agg(
        F.max_by(payload, _order_struct(valid)).alias("w"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*keys, *[F.col(f"w.{c}").alias(c) for c in carried], "copies")


def split_clean(
    marked: DataFrame,
    key: str | tuple[str, ...],
    columns: tuple[str, ...],
    duplicate_reason: str,
) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (silver, quarantine).

    ``marked`` holds the source columns, ``valid``, ``reason`` and the row
    identity. Silver keeps exactly ``columns``; quarantine keeps every input
    column (lineage included) and ``_rejection_reason``.
    """
    valid = marked.where(F.col("valid"))
    winners = latest_per_key(valid, key, columns)
    silver = winners.select(*columns)
    losers = valid.join(winners.select(*_ROW_ID), list(_ROW_ID), "left_anti").withColumn(
        "reason", F.lit(duplicate_reason)
    )
    invalid = marked.where(~F.col("valid"))
    keep = [c for c in marked.columns if c not in ("valid", "reason")]
    quarantine = invalid.unionByName(losers).select(*keep, F.col("reason").alias("_rejection_reason"))
    return silver, quarantine


def _kept(columns: tuple[str, ...], key: str, allowed: tuple[str, ...]) -> tuple[str, ...]:
    unknown = [c for c in columns if c not in allowed]
    if unknown:
        raise ValueError(f"unknown Silver columns: {unknown}")
    return tuple(c for c in allowed if c == key or c in columns)


def clean_patients(raw: DataFrame, columns: tuple[str, ...] = PATIENT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Raw (or Bronze) patients to (Silver patients, patient quarantine).

    ``columns`` selects the Silver columns a caller needs (the key is always
    kept); columns nobody uses are then never read from the source.
    """
    return split_clean(mark_patients(raw), "subject_id", _kept(columns, "subject_id", PATIENT_COLUMNS), DUPLICATE_PATIENT)


def clean_admissions(raw: DataFrame, columns: tuple[str, ...] = ADMISSION_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Raw (or Bronze) admissions to (Silver admissions, admission quarantine); ``columns`` as for patients.

    Quarantine holds the times as the source wrote them, so the text behind a rejection can be read.
    """
    texts = {f"_text_{c}": F.col(c) for c in ADMISSION_TIME_COLUMNS}
    marked = mark_admissions(raw.withColumns(texts))
    silver, quarantine = split_clean(marked, "hadm_id", _kept(columns, "hadm_id", ADMISSION_COLUMNS), DUPLICATE_ADMISSION)
    return silver, quarantine.withColumns({c: F.col(f"_text_{c}") for c in ADMISSION_TIME_COLUMNS}).drop(*texts)


def clean_icd_codes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw coded diagnoses or procedures to (Silver, quarantine), with codes in one spelling.

    A code keeps its ASCII letters and digits, in upper case; a row without any
    is invalid. Of the valid rows with one subject_id, hadm_id and seq_num the
    last in source order stays. Quarantine holds the codes as the source wrote them.
    """
    columns = tuple(c for c in raw.columns if c not in (*_ROW_ID, "_source_file"))
    code = F.upper(F.regexp_replace("icd_code", "[^A-Za-z0-9]", ""))
    valid = F.coalesce(F.length(code) > 0, F.lit(False))
    marked = raw.withColumns(
        {"_text_icd_code": F.col("icd_code"), "icd_code": code, "valid": valid, "reason": F.when(~valid, F.lit(INVALID_ICD_CODE))}
    )
    silver, quarantine = split_clean(marked, ("subject_id", "hadm_id", "seq_num"), columns, DUPLICATE_KEY)
    return silver, quarantine.withColumn("icd_code", F.col("_text_icd_code")).drop("_text_icd_code")


def admission_duplicates(raw: DataFrame) -> DataFrame:
    """Per hadm_id among valid rows: copies, losers and the kept row's restated fields."""
    valid = mark_admissions(raw).where(F.col("valid"))
    winners = latest_per_key(valid, "hadm_id", ADMISSION_COLUMNS)
    return winners.select(
        "hadm_id",
        "copies",
        (F.col("copies") - 1).alias("losers"),
        "insurance",
        "discharge_location",
    )


def quarantine_union(patient_quarantine: DataFrame, admission_quarantine: DataFrame) -> DataFrame:
    """Bag union of both quarantines: dataset, ids as stored and reason."""
    p = patient_quarantine.select(
        F.lit("patients").alias("dataset"),
        "subject_id",
        F.lit(None).cast("bigint").alias("hadm_id"),
        F.col("_rejection_reason").alias("reason"),
    )
    a = admission_quarantine.select(
        F.lit("admissions").alias("dataset"),
        "subject_id",
        "hadm_id",
        F.col("_rejection_reason").alias("reason"),
    )
    return p.unionByName(a)


def reconciliation(dataset: str, bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Row conservation for one cleaned dataset: Bronze = Silver + quarantine.

    One aggregate over the three tables tagged by origin.
    """
    tagged = (
        bronze.select(F.lit("b").alias("t"), F.lit(None).cast("string").alias("r"))
        .unionByName(silver.select(F.lit("s").alias("t"), F.lit(None).cast("string").alias("r")))
        .unionByName(quarantine.select(F.lit("q").alias("t"), F.col("_rejection_reason").alias("r")))
    )
    counts = tagged.agg(
        F.count_if(F.col("t") == "b").alias("bronze_rows"),
        F.count_if(F.col("t") == "s").alias("silver_rows"),
        F.count_if((F.col("t") == "q") & F.col("r").startswith("INVALID_")).alias("invalid_rows"),
        F.count_if((F.col("t") == "q") & F.col("r").startswith("DUPLICATE_")).alias("duplicate_rows"),
    )
    return counts.select(
        F.lit(dataset).alias("dataset"),
        "bronze_rows",
        "silver_rows",
        "invalid_rows",
        "duplicate_rows",
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("invalid_rows") + F.col("duplicate_rows")).alias(
            "balanced"
        ),
    )
