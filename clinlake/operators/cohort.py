"""Gold cohort tables: readmission features, patient summaries and lookups.

All per-patient history features come from one ordering of a patient's
stays, (admittime, hadm_id), applied after the admission-patient join. By
default it is one window per patient, sharing the join's ``subject_id``
partitioning; when one patient holds more stays than a task should sort,
the ordering is split over range partitions and stitched (see
:func:`stay_sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.timestamps import day_count

READMISSION_WINDOW_DAYS = 30

FEATURE_COLUMNS = (
    "subject_id",
    "hadm_id",
    "prediction_cutoff",
    "gender",
    "admission_type",
    "insurance",
    "age_at_admission",
    "length_of_stay_days",
    "prior_admissions",
    "readmitted_30d",
    "days_to_next_admission",
)

PATIENT_360_COLUMNS = (
    "subject_id",
    "gender",
    "anchor_age",
    "anchor_year",
    "anchor_year_group",
    "dod",
    "admission_count",
    "first_admission_at",
    "latest_discharge_at",
    "in_hospital_death_count",
)


def stay_order() -> Window:
    """A patient's stays in time order, ties settled by hadm_id."""
    return Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")


def admission_patient_join(silver_admissions: DataFrame, silver_patients: DataFrame) -> DataFrame:
    """Silver admissions with gender, anchor age and year of their Silver patient.

    Inner join: orphan admissions leave. Silver patients are unique per
    subject_id, so each admission matches at most once.
    """
    patients = silver_patients.select("subject_id", "gender", "anchor_age", "anchor_year")
    return silver_admissions.join(patients, "subject_id", "inner")


# A patient's stays beyond which ordering is split over several tasks.
SKEW_GROUP_ROWS = 2_000_000


def _spanning_keys(spans: list[tuple[int, object, object]]) -> set:
    """Keys present in more than one range partition (at most two per partition)."""
    seen: dict = {}
    for part, lo, hi in spans:
        for k in {lo, hi}:
            seen.setdefault(k, set()).add(part)
    return {k for k, parts in seen.items() if len(parts) > 1}


def stay_sequence(df: DataFrame, split: bool = False) -> DataFrame:
    """Add ``_seq`` (1-based position in the patient's stays), ``_next_admittime``, ``_next_hadm_id``.

    By default one window per patient. With ``split`` (a patient may hold a
    large share of all stays), rows are range-partitioned by (subject_id,
    admittime, hadm_id) so a hot patient spans several tasks; positions and
    next stays are computed per (patient, partition) and stitched with the
    counts and first rows of the partitions of patients that span them - at
    most two patients per partition, a bounded broadcast.
    """
    if not split:
        w = stay_order()
        return df.withColumns(
            {
                "_seq": F.row_number().over(w),
                "_next_admittime": F.lead("admittime").over(w),
                "_next_hadm_id": F.lead("hadm_id").over(w),
            }
        )
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partition ids are fixed once
    # with a reliable checkpoint before they are read three times.
    ranged = (
        df.repartitionByRange(parts, "subject_id", "admittime", "hadm_id")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    spans = [
        (r["_part"], r["lo"], r["hi"])
        for r in ranged.groupBy("_part").agg(F.min("subject_id").alias("lo"), F.max("subject_id").alias("hi")).collect()
    ]
    spanning = _spanning_keys(spans)
    w = Window.partitionBy("subject_id", "_part").orderBy("admittime", "hadm_id")
    local = ranged.withColumns(
        {
            "_seq": F.row_number().over(w),
            "_next_admittime": F.lead("admittime").over(w),
            "_next_hadm_id": F.lead("hadm_id").over(w),
        }
    )
    if not spanning:
        return local.drop("_part")
    stats = (
        ranged.where(F.col("subject_id").isin(*spanning))
        .groupBy("subject_id", "_part")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("admittime", "hadm_id")).alias("first"),
        )
        .collect()
    )
    by_key: dict = {}
    for r in stats:
        by_key.setdefault(r["subject_id"], []).append((r["_part"], r["n"], r["first"]))
    stitch = []
    for key, items in by_key.items():
        items.sort(key=lambda x: (x[2]["admittime"], x[2]["hadm_id"]))
        offset = 0
        for i, (part, n, _) in enumerate(items):
            nxt = items[i + 1][2] if i + 1 < len(items) else None
            stitch.append((key, part, offset, nxt["admittime"] if nxt else None, nxt["hadm_id"] if nxt else None))
            offset += n
    key_type = df.schema["subject_id"].dataType.simpleString()
    table = spark.createDataFrame(
        stitch, f"subject_id {key_type}, _part int, _offset long, _cont_admittime timestamp_ntz, _cont_hadm_id long"
    )
    joined = local.join(F.broadcast(table), ["subject_id", "_part"], "left")
    last_in_part = F.col("_next_hadm_id").isNull()
    return joined.withColumns(
        {
            "_seq": F.col("_seq") + F.coalesce(F.col("_offset"), F.lit(0)),
            "_next_admittime": F.when(last_in_part, F.col("_cont_admittime")).otherwise(F.col("_next_admittime")),
            "_next_hadm_id": F.when(last_in_part, F.col("_cont_hadm_id")).otherwise(F.col("_next_hadm_id")),
        }
    ).drop("_part", "_offset", "_cont_admittime", "_cont_hadm_id")


def with_history(joined: DataFrame, day_mode: str = "calendar", split: bool = False) -> DataFrame:
    """Add next_hadm_id, days_to_next_admission and prior_admissions."""
    seq = stay_sequence(joined, split)
    return seq.withColumns(
        {
            "next_hadm_id": F.col("_next_hadm_id"),
            "days_to_next_admission": day_count(F.col("dischtime"), F.col("_next_admittime"), day_mode),
            "prior_admissions": (F.col("_seq") - 1).cast("int"),
        }
    ).drop("_seq", "_next_admittime", "_next_hadm_id")


def stay_measures(joined: DataFrame, day_mode: str = "calendar") -> DataFrame:
    """Length of stay, age at admission and prediction cutoff per joined admission."""
    return joined.withColumns(
        {
            "length_of_stay_days": day_count(F.col("admittime"), F.col("dischtime"), day_mode),
            "age_at_admission": (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).cast("int"),
            "prediction_cutoff": F.col("dischtime"),
        }
    )


def readmission_label(gap: Column, window_days: int = READMISSION_WINDOW_DAYS) -> Column:
    """1 when the next stay starts 0 to ``window_days`` days after discharge, else 0."""
    return F.when(gap.between(0, window_days), F.lit(1)).otherwise(F.lit(0)).cast("int")


def build_readmission_features(
    silver_patients: DataFrame,
    silver_admissions: DataFrame,
    day_mode: str = "calendar",
    split: bool = False,
) -> DataFrame:
    """One row per admission discharged alive, with history features and label.

    History is computed over all stays, fatal ones included, before fatal
    stays are dropped: a fatal next stay counts as a readmission, and the
    last stay is labelled 0 without censoring.
    """
    adm = silver_admissions.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag", "admission_type", "insurance"
    )
    joined = admission_patient_join(adm, silver_patients)
    hist = stay_measures(with_history(joined, day_mode, split), day_mode)
    labelled = hist.withColumn("readmitted_30d", readmission_label(F.col("days_to_next_admission")))
    return labelled.where(F.col("hospital_expire_flag") != 1).select(*FEATURE_COLUMNS)


def admission_summary(silver_admissions: DataFrame) -> DataFrame:
    """Per patient: admissions, first admission, latest discharge, in-hospital deaths.

    Silver holds one row per hadm_id, so counting rows counts distinct
    admissions without a second aggregation pass.
    """
    return silver_admissions.groupBy("subject_id").agg(
        F.count("hadm_id").alias("admission_count"),
        F.min("admittime").alias("first_admission_at"),
        F.max("dischtime").alias("latest_discharge_at"),
        F.sum(F.col("hospital_expire_flag").cast("bigint")).alias("in_hospital_death_count"),
    )


def build_patient_360(silver_patients: DataFrame, silver_admissions: DataFrame) -> DataFrame:
    """Every Silver patient with its admission summary; no admissions keeps NULLs.

    The summary is aggregated before the join, so the join sees one row per
    patient on each side.
    """
    summary = admission_summary(silver_admissions)
    return silver_patients.join(summary, "subject_id", "left").select(*PATIENT_360_COLUMNS)


def patient_lookup(patient_360: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """One row per requested subject_id with ``found`` and the patient_360 values."""
    ids = requested_ids.select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
    p = patient_360.withColumn("found", F.lit(True))
    out = ids.join(p, "subject_id", "left").withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
    return out.select("subject_id", "found", *PATIENT_360_COLUMNS[1:])


def largest_patient_group(admissions: DataFrame) -> int:
    """Rows of the patient with the most admission rows (a one-column partial aggregate)."""
    top = admissions.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return int(top or 0)


def patient_timeline(silver_admissions: DataFrame, split: bool = False) -> DataFrame:
    """Each patient's Silver stays in time order, numbered from 1, deaths included."""
    seq = stay_sequence(silver_admissions, split)
    return seq.select(
        "subject_id",
        F.col("_seq").cast("int").alias("position"),
        "hadm_id",
        "admittime",
        "dischtime",
        "admission_type",
        "hospital_expire_flag",
    )


def patient_list(patient_360: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` (1 to 100) patients by subject_id, ranked from 1."""
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= 100:
        raise ValueError("n must be an integer from 1 to 100")
    top = patient_360.orderBy("subject_id").limit(n)
    # At most 100 rows after the limit, so one ordered window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("subject_id")).cast("int"))
    return ranked.select("rank", *PATIENT_360_COLUMNS)


def duplicate_patient_keys(raw_patients: DataFrame, raw_admissions: DataFrame) -> DataFrame:
    """Patient keys that would multiply admissions in a many-to-one join.

    Non-NULL subject_id values occurring more than once among patients, with
    the number of raw admission rows each would multiply. Both counts are
    partial aggregates, joined on the (unique) key.
    """
    dup = (
        raw_patients.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    adm = raw_admissions.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("affected_admissions")
    )
    return dup.join(adm, "subject_id", "left").select(
        "subject_id", "occurrences", F.coalesce(F.col("affected_admissions"), F.lit(0)).alias("affected_admissions")
    )
