"""Classification metrics over (label, probability) rows.

All metrics reduce the rows first - by distinct score, or by how many grid
thresholds a score passes - so what is ordered or expanded is bounded by
the score resolution or the grid, never by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.ranking import running_sums

# Decision thresholds 0.10, 0.11, ..., 0.90, each computed as 0.1 + 0.01 * i.
THRESHOLD_GRID = tuple(0.1 + 0.01 * i for i in range(81))
#: Ranges of probability in which scores are ordered.
AREA_BINS = 4096


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_at(scored: DataFrame, threshold: float, label: str = "y", prob: str = "p") -> DataFrame:
    """One row: tn, fp, fn, tp, precision, recall, f1, specificity and Brier score."""
    pred = F.col(prob) >= F.lit(threshold)
    pos = F.col(label) == 1
    counts = scored.agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
        F.avg(F.pow(F.col(prob) - F.col(label), 2)).alias("brier"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "tn",
        "fp",
        "fn",
        "tp",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _ratio(tn, tn + fp).alias("specificity"),
        F.col("brier").cast("double").alias("brier"),
    )


GRID_START, GRID_STEP, GRID_SIZE = 0.1, 0.01, 81


def _grid_value(i: Column) -> Column:
    return F.lit(GRID_START) + F.lit(GRID_STEP) * i.cast("double")


def thresholds_passed(p: Column) -> Column:
    """How many grid thresholds 0.1 + 0.01 * i (i = 0..80) are <= p.

    A floor estimate corrected by one exact comparison against the same
    double grid values; plain arithmetic, so it stays in generated code.
    """
    guess = F.least(F.greatest(F.floor((p - F.lit(GRID_START)) / F.lit(GRID_STEP)), F.lit(-1)), F.lit(GRID_SIZE - 1))
    fixed = (
        F.when((guess >= 0) & (p < _grid_value(guess)), guess - 1)
        .when((guess < GRID_SIZE - 1) & (p >= _grid_value(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    return (fixed + 1).cast("int")


def threshold_table(scored: DataFrame, label: str = "y", prob: str = "p", grid=THRESHOLD_GRID) -> DataFrame:
    """Confusion counts and F1 at every grid threshold.

    Each row is binned by how many grid thresholds its score reaches; only
    the (bin, label) counts - at most 2 x (len(grid) + 1) rows - are then
    expanded over the grid.
    """
    grid_arr = F.array(*[F.lit(float(t)) for t in grid])
    if tuple(grid) == THRESHOLD_GRID:
        passed = thresholds_passed(F.col(prob))
    else:
        passed = F.size(F.filter(grid_arr, lambda t: F.col(prob) >= t))
    bins = scored.groupBy(passed.alias("passed")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    idx = F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))).alias("i")
    expanded = bins.select("passed", "pos", "neg", idx)
    hit = F.col("passed") > F.col("i")
    per_t = expanded.groupBy("i").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return per_t.select(
        F.element_at(grid_arr, F.col("i") + 1).alias("threshold"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
    )


def best_threshold(scored: DataFrame, label: str = "y", prob: str = "p", grid=THRESHOLD_GRID) -> DataFrame:
    """The grid threshold with the highest F1, the lowest on ties (one row)."""
    return threshold_table(scored, label, prob, grid).orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def score_counts(scored: DataFrame, label: str = "y", prob: str = "p") -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    return scored.groupBy(F.col(prob).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("neg"),
    )


def average_precision(scored: DataFrame, label: str = "y", prob: str = "p") -> DataFrame:
    """Step-wise average precision: sum over distinct scores of recall gain x precision.

    One row: rows, positives, average_precision (NULL without positives).
    """
    cum, totals = running_sums(score_counts(scored, label, prob), "s", ["pos", "neg"], descending=True)
    n_pos = totals["pos"]
    rows = int(totals["pos"] + totals["neg"])
    term = (F.col("pos") / F.lit(n_pos if n_pos else 1.0)) * (
        F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    )
    ap = cum.agg(F.sum(term).alias("ap"))
    return ap.select(
        F.lit(rows).cast("bigint").alias("rows"),
        F.lit(int(n_pos)).cast("bigint").alias("positives"),
        (F.col("ap") if n_pos else F.lit(None)).cast("double").alias("average_precision"),
    )


def roc_auc(scored: DataFrame, label: str = "y", prob: str = "p") -> DataFrame:
    """ROC area: share of (positive, negative) pairs ordered right, ties half.

    One row: positives, negatives, roc_auc (NULL when a class is absent).
    """
    cum, totals = running_sums(score_counts(scored, label, prob), "s", ["pos", "neg"], descending=True)
    n_pos, n_neg = totals["pos"], totals["neg"]
    # Negatives strictly below s = all negatives - negatives at or above s.
    below = F.lit(n_neg) - F.col("cum_neg")
    auc = cum.agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("u"))
    value = F.col("u") / F.lit(n_pos * n_neg) if n_pos and n_neg else F.lit(None)
    return auc.select(
        F.lit(int(n_pos)).cast("bigint").alias("positives"),
        F.lit(int(n_neg)).cast("bigint").alias("negatives"),
        value.cast("double").alias("roc_auc"),
    )


def roc_auc_by(scored: DataFrame, groups: list[str], label: str = "y", prob: str = "p") -> DataFrame:
    """ROC area of each group (groups, roc_auc); NULL where one label is absent.

    Probabilities are cut into ``AREA_BINS`` ranges. Counts below a score are
    those of the lower ranges plus those within its own, so even the largest
    group is ordered in many tasks.
    """
    counts = scored.groupBy(*groups, F.col(prob).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ).withColumn("bin", F.floor(F.col("s") * AREA_BINS))
    bins = counts.groupBy(*groups, "bin").agg(F.sum("pos").alias("bin_pos"), F.sum("neg").alias("bin_neg"))
    group = Window.partitionBy(*groups)
    lower = F.coalesce(F.sum("bin_neg").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = bins.select(*groups, "bin", lower.alias("lower"), F.sum("bin_pos").over(group).alias("all_pos"), F.sum("bin_neg").over(group).alias("all_neg"))
    same = [c.eqNullSafe(d) for c, d in ((counts[g], bins[g]) for g in (*groups, "bin"))]
    within = Window.partitionBy(*(counts[g] for g in (*groups, "bin"))).orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    below = F.col("lower") + F.sum("neg").over(within) - F.col("neg")
    joined = counts.join(bins, same).select(*(counts[g] for g in groups), "all_pos", "all_neg", (F.col("pos") * (below + 0.5 * F.col("neg"))).alias("won"))
    pairs = F.max(F.col("all_pos") * F.col("all_neg"))
    return joined.groupBy(*groups).agg(F.when(pairs > 0, F.sum("won") / pairs).alias("roc_auc"))


def calibration(scored: DataFrame, label: str = "y", prob: str = "p") -> DataFrame:
    """Mean probability and observed rate for each tenth of probability that occurs."""
    tenth = F.least(F.floor(F.col(prob) * 10), F.lit(9)).cast("int").alias("tenth")
    return scored.groupBy(tenth).agg(
        F.count("*").alias("rows"), F.avg(prob).alias("mean_probability"), F.avg(F.col(label).cast("double")).alias("observed_rate")
    )
