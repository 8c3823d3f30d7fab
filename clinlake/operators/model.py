"""The 30-day readmission model: split, preprocessing, fit, selection, scoring.

Preprocessing is fitted with SQL aggregates (exact median, mean and
population deviation; mode and levels by code point), because MLlib's
scaler and approximate medians compute other statistics. The logistic
regression itself is MLlib's distributed L-BFGS with balanced class
weights and ``regParam = 1 / (C * n)``, which minimises the same objective
as ``C * sum(w * logloss) + |beta|^2 / 2``.

A fitted model is a small record - statistics, levels, coefficients,
threshold - saved as JSON. Scoring is one column expression built from it,
so batch and streaming scoring run inside whole-stage code generation and
a reloaded model scores identically.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.operators.ranking import hash_rank_within, running_sums

NUMERIC_FEATURES = ("age_at_admission", "length_of_stay_days", "prior_admissions")
CATEGORICAL_FEATURES = ("gender", "admission_type", "insurance")
LABEL = "readmitted_30d"
C_GRID = (0.1, 1.0, 10.0)
SPLIT_SHARE = 0.15
DISCLAIMER = "Research decision support only; not a diagnosis."


# --- patient-disjoint split ---------------------------------------------------


def split_sizes(n: int, share: float = SPLIT_SHARE) -> tuple[int, int]:
    """(test, validation) patient counts for a stratum of ``n``."""
    t = max(1, round(share * n))
    return t, t


def assign_splits(features: DataFrame, seed: int = 42, share: float = SPLIT_SHARE) -> DataFrame:
    """One row per patient: stratum (max label) and split (train/validation/test).

    Within each stratum, patients are ordered by a seeded hash of their id (a
    reproducible shuffle); the first ``max(1, round(share * n))`` go to test,
    as many again to validation, the rest to train.
    """
    patients = features.groupBy("subject_id").agg(F.max(LABEL).cast("int").alias("stratum"))
    ranked, sizes = hash_rank_within(patients, "stratum", "subject_id", seed)
    cuts = {g: split_sizes(n, share) for g, n in sizes.items()}
    test_cut = F.lit(0)
    for g, (t, _) in cuts.items():
        test_cut = F.when(F.col("stratum") == g, F.lit(t)).otherwise(test_cut)
    split = (
        F.when(F.col("rank") < test_cut, F.lit("test"))
        .when(F.col("rank") < 2 * test_cut, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.select("subject_id", "stratum", split.alias("split"))


def assign_splits_by_time(features: DataFrame, share: float = SPLIT_SHARE) -> DataFrame:
    """One row per patient with its split: the patients who come last are test, those before them validation.

    Patients are ordered by their first prediction_cutoff, then subject_id. The
    counts of distinct first cutoffs are summed up in ranges, so no task orders
    all patients.
    """
    patients = features.groupBy("subject_id").agg(F.min("prediction_cutoff").alias("first"))
    since = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("first"))
    patients = patients.withColumn("at", since.cast("double"))
    times = patients.groupBy("at").agg(F.count("*").cast("double").alias("n"))
    summed, totals = running_sums(times, "at", ["n"], descending=True)
    later = summed.select("at", (F.col("cum_n") - F.col("n")).alias("later"))
    order = Window.partitionBy("at").orderBy(F.desc("subject_id"))
    place = F.row_number().over(order) + F.col("later")
    test, validation = split_sizes(int(totals["n"]), share)
    split = F.when(place <= test, "test").when(place <= test + validation, "validation").otherwise("train")
    return patients.join(later, "at").select("subject_id", split.alias("split"))


def split_rows(features: DataFrame, assignment: DataFrame) -> DataFrame:
    """Every feature row with its patient's split (a join on the patient key)."""
    return features.join(assignment.select("subject_id", "split"), "subject_id", "inner")


def split_summary(rows_with_split: DataFrame) -> DataFrame:
    """Rows, patients and positives per split, and whether both labels occur."""
    return rows_with_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("subject_id").alias("patients"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
    ).withColumn("both_classes", (F.col("positives") > 0) & (F.col("positives") < F.col("rows")))


# --- preprocessing ----------------------------------------------------------------


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of non-NULL values (mean of the two middle ones for even counts).

    Values are counted per distinct value and located with bucketed running
    counts, so no task holds the whole column.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    cum, totals = running_sums(counts, "v", ["n"], descending=False)
    total = int(totals["n"])
    if total == 0:
        return None
    k1, k2 = (total + 1) // 2, (total + 2) // 2
    picks = cum.where(
        ((F.col("cum_n") >= k1) & (F.col("cum_n") - F.col("n") < k1))
        | ((F.col("cum_n") >= k2) & (F.col("cum_n") - F.col("n") < k2))
    ).select("v", "cum_n", "n").collect()

    def at(k):
        for r in picks:
            if r["cum_n"] >= k and r["cum_n"] - r["n"] < k:
                return r["v"]
        raise AssertionError("median position not found")

    return (at(k1) + at(k2)) / 2.0


@dataclass
class NumericStats:
    feature: str
    median: float
    mean: float
    std: float
    scale: float


@dataclass
class CategoricalLevels:
    feature: str
    levels: list[str]
    counts: list[int]
    mode: str | None


# Distinct (feature, value) pairs small enough to bring to the driver as a histogram.
HISTOGRAM_COLLECT_LIMIT = 1_000_000


def _median_of_histogram(items: list[tuple[float, int]]) -> float | None:
    total = sum(n for _, n in items)
    if total == 0:
        return None
    k1, k2 = (total + 1) // 2, (total + 2) // 2
    picked = {}
    seen = 0
    for v, n in sorted(items):
        for k in (k1, k2):
            if k not in picked and seen < k <= seen + n:
                picked[k] = v
        seen += n
    return (picked[k1] + picked[k2]) / 2.0


def exact_medians(df: DataFrame, features) -> dict[str, float | None]:
    """Exact medians of several columns from one histogram of (feature, value) counts.

    The histogram has one row per distinct value, not per row; when it is
    within ``HISTOGRAM_COLLECT_LIMIT`` rows it is brought to the driver,
    otherwise each median is located with bucketed running counts.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v")) for f in features])).alias("x")
    ).select("x.f", "x.v").where(F.col("v").isNotNull())
    hist = stacked.groupBy("f", "v").agg(F.count(F.lit(1)).alias("n"))
    if hist.count() > HISTOGRAM_COLLECT_LIMIT:
        return {f: exact_median(df, f) for f in features}
    by_feature: dict[str, list] = {f: [] for f in features}
    for r in hist.collect():
        by_feature[r["f"]].append((r["v"], int(r["n"])))
    return {f: _median_of_histogram(items) for f, items in by_feature.items()}


def fit_numeric(train: DataFrame, features=NUMERIC_FEATURES) -> list[NumericStats]:
    """Median imputation then standardisation (population deviation; 0 scales by 1)."""
    medians = exact_medians(train, features)
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(medians[f] if medians[f] is not None else 0.0)) for f in features}
    aggs = []
    for f in features:
        aggs += [F.avg(filled[f]).alias(f"{f}__mean"), F.stddev_pop(filled[f]).alias(f"{f}__std")]
    row = train.agg(*aggs).first()
    out = []
    for f in features:
        std = float(row[f"{f}__std"] or 0.0)
        out.append(
            NumericStats(f, float(medians[f] or 0.0), float(row[f"{f}__mean"] or 0.0), std, std if std != 0.0 else 1.0)
        )
    return out


def level_counts(train: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, rows) for every non-NULL level, one aggregate over all features."""
    stacked = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
        ).alias("kv")
    ).select("kv.feature", "kv.level")
    return stacked.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))


def fit_categorical(train: DataFrame, features=CATEGORICAL_FEATURES) -> list[CategoricalLevels]:
    """Levels in code-point order, their counts and the mode (first level on ties)."""
    rows = level_counts(train, features).collect()
    out = []
    for f in features:
        items = sorted(
            ((r["level"], int(r["rows"])) for r in rows if r["feature"] == f),
            key=lambda kv: [ord(ch) for ch in kv[0]],
        )
        mode = None
        best = -1
        for level, n in items:
            if n > best:
                mode, best = level, n
        out.append(CategoricalLevels(f, [lv for lv, _ in items], [n for _, n in items], mode))
    return out


def _term_names(numeric: list[NumericStats], categorical: list[CategoricalLevels]) -> list[str]:
    return [s.feature for s in numeric] + [f"{c.feature}={lv}" for c in categorical for lv in c.levels]


def design_columns(numeric: list[NumericStats], categorical: list[CategoricalLevels]) -> list[Column]:
    """The preprocessed feature columns, in term order."""
    cols = []
    for s in numeric:
        x = F.coalesce(F.col(s.feature).cast("double"), F.lit(s.median))
        cols.append((x - F.lit(s.mean)) / F.lit(s.scale))
    for c in categorical:
        v = F.coalesce(F.col(c.feature).cast("string"), F.lit(c.mode))
        for lv in c.levels:
            cols.append(F.when(v == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)))
    return cols


# --- fitting ----------------------------------------------------------------------


@dataclass
class ReadmissionModel:
    numeric: list[NumericStats]
    categorical: list[CategoricalLevels]
    intercept: float
    coefficients: list[float]
    c_value: float
    threshold: float = 0.5
    run_id: str = ""
    metadata: dict = field(default_factory=dict)

    def terms(self) -> list[str]:
        return _term_names(self.numeric, self.categorical)

    def linear_predictor(self) -> Column:
        z = F.lit(self.intercept)
        for coef, col in zip(self.coefficients, design_columns(self.numeric, self.categorical)):
            z = z + F.lit(coef) * col
        return z

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> ReadmissionModel:
        d = json.loads(text)
        return ReadmissionModel(
            numeric=[NumericStats(**s) for s in d["numeric"]],
            categorical=[CategoricalLevels(**c) for c in d["categorical"]],
            intercept=d["intercept"],
            coefficients=d["coefficients"],
            c_value=d["c_value"],
            threshold=d["threshold"],
            run_id=d["run_id"],
            metadata=d.get("metadata", {}),
        )


def balanced_weights(df: DataFrame, label: str = LABEL) -> tuple[DataFrame, int]:
    """Add row weight ``_w`` = n / (2 * n_label); returns (frame, n)."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")).first()
    n, n1 = int(counts["n"]), int(counts["n1"])
    n0 = n - n1
    if n1 == 0 or n0 == 0:
        raise ValueError("both labels are needed to fit")
    w1, w0 = n / (2.0 * n1), n / (2.0 * n0)
    return df.withColumn("_w", F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))), n


def fit_logistic(
    train: DataFrame,
    numeric: list[NumericStats],
    categorical: list[CategoricalLevels],
    c_value: float = 1.0,
    label: str = LABEL,
    max_iter: int = 2000,
    tol: float = 1e-11,
) -> ReadmissionModel:
    """L2 logistic regression with balanced class weights; the intercept is not penalised."""
    weighted, n = balanced_weights(train, label)
    cols = design_columns(numeric, categorical)
    names = [f"_x{i}" for i in range(len(cols))]
    framed = weighted.select(
        F.col(label).cast("double").alias("_label"),
        F.col("_w"),
        *[c.alias(name) for c, name in zip(cols, names)],
    )
    framed = VectorAssembler(inputCols=names, outputCol="_features").transform(framed)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_w",
        regParam=1.0 / (c_value * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    fitted = lr.fit(framed)
    return ReadmissionModel(
        numeric=numeric,
        categorical=categorical,
        intercept=float(fitted.intercept),
        coefficients=[float(x) for x in fitted.coefficients.toArray()],
        c_value=float(c_value),
    )


def coefficient_table(spark: SparkSession, model: ReadmissionModel) -> DataFrame:
    rows = [("intercept", model.intercept)] + list(zip(model.terms(), model.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


# --- scoring requests -------------------------------------------------------------


def scoring_violations() -> Column:
    """Violated input fields of a scoring request, in rule order (empty when valid)."""

    def bad_range(c, lo, hi):
        return F.when(F.coalesce(~F.col(c).between(lo, hi), F.lit(True)), F.lit(c))

    def bad_len(c, lo, hi):
        return F.when(F.coalesce(~F.char_length(F.col(c)).between(lo, hi), F.lit(True)), F.lit(c))

    return F.array_compact(
        F.array(
            bad_range("age_at_admission", 0, 120),
            bad_range("length_of_stay_days", 0, 365),
            bad_range("prior_admissions", 0, 1000),
            bad_len("gender", 1, 20),
            bad_len("admission_type", 1, 100),
            bad_len("insurance", 1, 100),
        )
    )


def score_requests(requests: DataFrame, model: ReadmissionModel) -> DataFrame:
    """Validate and score every request; invalid ones keep only their violations."""
    checked = requests.withColumn("violations", scoring_violations()).withColumn(
        "valid", F.size("violations") == 0
    )
    p = model.probability()
    ok = F.col("valid")
    return checked.select(
        "request_id",
        "valid",
        "violations",
        F.when(ok, p).alias("risk_probability"),
        F.when(ok, F.when(p >= F.lit(model.threshold), F.lit("high")).otherwise(F.lit("lower"))).alias("risk_level"),
        F.when(ok, F.lit(model.threshold)).alias("threshold"),
        F.when(ok, F.lit(model.run_id)).alias("model_run_id"),
        F.when(ok, F.lit(DISCLAIMER)).alias("disclaimer"),
    )
