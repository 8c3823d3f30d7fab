"""Laboratory, medication and diagnosis history: what was known at a time, and courses over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Times are counted in days from here; it only keeps the numbers small.
DAY_ZERO = "2150-01-01 00:00:00"


def known_labs(cutoffs: DataFrame, labs: DataFrame) -> DataFrame:
    """Distinct results of each stay stored by its cutoff: (hadm_id, lab_results, abnormal_results)."""
    stored = labs.where("hadm_id is not null and storetime is not null").select("hadm_id", "labevent_id", "storetime", "flag")
    known = stored.join(cutoffs, "hadm_id").where(F.col("storetime") <= F.col("prediction_cutoff"))
    results = known.groupBy("hadm_id", "labevent_id").agg(F.max(F.coalesce(F.col("flag") == "abnormal", F.lit(False))).alias("abnormal"))
    return results.groupBy("hadm_id").agg(F.count("*").alias("lab_results"), F.count_if("abnormal").alias("abnormal_results"))


def known_drugs(cutoffs: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Distinct drugs of each stay started by its cutoff: (hadm_id, drugs)."""
    name = F.lower(F.trim("drug"))
    ordered = prescriptions.where("hadm_id is not null and starttime is not null").select("hadm_id", "starttime", name.alias("name"))
    known = ordered.where("name <> ''").join(cutoffs, "hadm_id").where(F.col("starttime") <= F.col("prediction_cutoff"))
    return known.select("hadm_id", "name").distinct().groupBy("hadm_id").agg(F.count("*").alias("drugs"))


def past_diagnoses(stays: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct codes of the patient's other stays that ended by each admission: (hadm_id, past_diagnoses).

    ``stays``: subject_id, hadm_id, admittime, dischtime; ``codes``: hadm_id,
    icd_version, icd_code. A code counts from the end of the first stay that
    has it, so a running count over the patient's times replaces a join of
    stays with earlier stays. Only a stay that ends as it begins could count
    its own codes; those that no other stay brings in time are taken off.
    """
    per_code = Window.partitionBy("subject_id", "icd_version", "icd_code").orderBy("dischtime", "hadm_id")
    coded = codes.select("hadm_id", "icd_version", "icd_code").distinct().join(stays, "hadm_id")
    firsts = coded.withColumn("place", F.row_number().over(per_code)).where("place <= 2")
    stay = F.struct("dischtime", "hadm_id", "admittime")
    both = firsts.groupBy("subject_id", "icd_version", "icd_code").agg(
        F.max(F.when(F.col("place") == 1, stay)).alias("first"), F.max(F.when(F.col("place") == 2, F.col("dischtime"))).alias("second")
    )
    own = both.where("first.admittime = first.dischtime and (second is null or second > first.dischtime)")
    own = own.groupBy(F.col("first.hadm_id").alias("hadm_id")).agg(F.count("*").alias("own"))

    ended = both.groupBy("subject_id", F.col("first.dischtime").alias("at")).agg(F.count("*").alias("codes"))
    events = ended.select("subject_id", "at", F.lit(None).cast("bigint").alias("hadm_id"), "codes").unionByName(
        stays.select("subject_id", F.col("admittime").alias("at"), "hadm_id", F.lit(0).cast("bigint").alias("codes"))
    )
    # At equal times, codes (without a hadm_id) come before the admission.
    until = Window.partitionBy("subject_id").orderBy("at", F.asc_nulls_first("hadm_id")).rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("known", F.sum("codes").over(until)).where("hadm_id is not null")
    return counted.join(own, "hadm_id", "left").select("hadm_id", (F.col("known") - F.coalesce("own", F.lit(0))).alias("past_diagnoses"))


def clinical_features(features: DataFrame, stays: DataFrame, labs: DataFrame, prescriptions: DataFrame, codes: DataFrame) -> DataFrame:
    """The readmission table's stays with the history known at their prediction cutoff; counts are 0 without any."""
    cutoffs = features.select("hadm_id", "prediction_cutoff")
    out = features.select("subject_id", "hadm_id", "prediction_cutoff", "readmitted_30d")
    for counts in (known_labs(cutoffs, labs), known_drugs(cutoffs, prescriptions), past_diagnoses(stays, codes)):
        out = out.join(counts, "hadm_id", "left")
    counts = ("lab_results", "abnormal_results", "drugs", "past_diagnoses")
    return out.select("subject_id", "hadm_id", "prediction_cutoff", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "readmitted_30d")


def days(time: Column) -> Column:
    """A zone-less time in days, with fractions."""
    return F.timestamp_diff("MICROSECOND", F.lit(DAY_ZERO).cast("timestamp_ntz"), time) / 86_400_000_000


def lab_trends(labs: DataFrame) -> DataFrame:
    """First and last value, abnormal results and slope of each patient, item and unit.

    Copies of a result are combined first, then sums of each group; both begin
    in the tasks that read the rows, so no task gets all rows of a patient. The
    slope comes from sums centred on their means, which can be merged and stay
    exact for times far from zero.
    """
    usable = labs.where("valuenum is not null and not isnan(valuenum) and abs(valuenum) < double('infinity')")
    unit = F.coalesce(F.lower(F.trim("valueuom")), F.lit("")).alias("unit")
    result = F.min(F.struct("charttime", "valuenum", "flag")).alias("r")
    results = usable.select("subject_id", "itemid", unit, "labevent_id", "charttime", "valuenum", "flag").groupBy("subject_id", "itemid", "unit", "labevent_id").agg(result)
    at, order = F.struct("r.charttime", "r.valuenum"), F.struct("r.charttime", "labevent_id")
    trends = results.groupBy("subject_id", "itemid", "unit").agg(
        F.count("*").alias("results"),
        F.count_if(F.col("r.flag") == "abnormal").alias("abnormal_results"),
        F.min_by(at, order).alias("first"),
        F.max_by(at, order).alias("last"),
        F.round(F.regr_slope(F.col("r.valuenum"), days(F.col("r.charttime"))), 6).alias("slope_per_day"),
    )
    return trends.select(
        "subject_id", "itemid", "unit", "results", "abnormal_results", F.col("first.charttime").alias("first_charttime"), F.col("first.valuenum").alias("first_value"),
        F.col("last.charttime").alias("last_charttime"), F.col("last.valuenum").alias("last_value"), "slope_per_day",
    )
