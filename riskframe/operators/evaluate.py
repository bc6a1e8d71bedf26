"""Evaluation of a scored table: confusion counts, threshold and cost curves,
ROC, exact AUROC, average precision and score percentiles.

Every operator takes a frame with a ``score`` and a 0/1 label column.
Curves are built from counts per distinct score with exact running totals
(see ``ranking``), so ties form one step and no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import DEFAULT_THRESHOLD, KEY, LABEL
from riskframe.functions.expressions import safe_ratio
from riskframe.operators.ranking import running_totals, strictly_below_share

LOW_K, HIGH_K = 5, 95


def confusion(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, label: str = LABEL) -> DataFrame:
    pos = F.col("score") >= F.lit(float(threshold))
    y = F.col(label)
    return scored.agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count_if(~pos & (y == 0)).alias("tn"),
        F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 1)).alias("fn"),
        F.count_if(pos & (y == 1)).alias("tp"),
    )


def f1_of(tp, fp, fn):
    precision = safe_ratio(tp, tp + fp, 0.0)
    recall = safe_ratio(tp, tp + fn, 0.0)
    return precision, recall, F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))


def classification_metrics(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, label: str = LABEL) -> DataFrame:
    c = confusion(scored, threshold, label)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision, recall, f1 = f1_of(tp, fp, fn)
    return c.select(
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def threshold_level(score) -> F.Column:
    """The largest k in 5..95 with score >= k/100 (as doubles), or 4 when none."""
    k = F.floor(score * F.lit(100.0)).cast("int")
    k = F.when(score < k.cast("double") / F.lit(100.0), k - 1).otherwise(k)
    k = F.when(score >= (k + 1).cast("double") / F.lit(100.0), k + 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(LOW_K - 1)), F.lit(HIGH_K))


def threshold_sweep(scored: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """Confusion counts, miss rate, false-alarm rate and F1 at k/100, k = 5..95.

    One grouped pass counts rows by the highest threshold each score reaches;
    the 91 rows (per ``by`` group) are then suffix sums over at most 92 small
    rows.
    """
    by = by or []
    y = F.col(label)
    counts = scored.where(F.col("score").isNotNull()).groupBy(*by, threshold_level(F.col("score")).alias("k")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    levels = F.explode(F.sequence(F.lit(LOW_K - 1), F.lit(HIGH_K))).alias("k")
    if by:
        frame = counts.select(*by).distinct().select(*by, levels)
    else:
        frame = scored.sparkSession.range(1).select(levels)
    table = frame.join(counts, [*by, "k"], "left").fillna(0, ["pos", "neg"])
    # at most 92 rows per group: ordered windows over them are trivial
    parts = [F.col(c) for c in by]
    above = Window.partitionBy(*parts).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(*parts)
    swept = table.select(
        *by,
        "k",
        F.sum("pos").over(above).alias("tp"),
        F.sum("neg").over(above).alias("fp"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    ).where(F.col("k") >= LOW_K)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    _, _, f1 = f1_of(tp, fp, fn)
    return swept.select(
        *by,
        (F.col("k").cast("double") / F.lit(100.0)).alias("threshold"),
        tn.cast("long").alias("tn"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn"), tp.cast("long").alias("tp"),
        F.try_divide(fn.cast("double"), (fn + tp).cast("double")).alias("miss_rate"),
        F.try_divide(fp.cast("double"), (fp + tn).cast("double")).alias("false_alarm_rate"),
        f1.alias("f1"),
    )


def cost_curve(sweep: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost ``cost_fn * fn + cost_fp * fp`` of every threshold for every cost pair.

    The 91-row sweep is attached to each cost pair as one array, so no join
    of the two tables is needed.
    """
    curve = sweep.select(F.collect_list(F.struct("threshold", "fn", "fp"))).scalar()
    return (
        costs.withColumn("_curve", curve)
        .select("setting_id", "cost_fn", "cost_fp", F.inline("_curve"))
        .select(
            "setting_id", "threshold", "cost_fn", "cost_fp", "fn", "fp",
            (F.col("cost_fn") * F.col("fn") + F.col("cost_fp") * F.col("fp")).alias("cost"),
        )
    )


def optimal_thresholds(sweep: DataFrame, costs: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per cost pair, the threshold of least cost, the lowest on ties."""
    curve = sweep.select(F.collect_list(F.struct("threshold", "fn", "fp"))).scalar()
    priced = F.transform(
        F.col("_curve"),
        lambda s: F.struct(
            (F.col("cost_fn") * s["fn"] + F.col("cost_fp") * s["fp"]).alias("cost"),
            s["threshold"].alias("threshold"), s["fn"].alias("fn"), s["fp"].alias("fp"),
        ),
    )
    best = F.array_min(priced)
    return costs.withColumn("_curve", curve).select(
        "setting_id", "cost_fn", "cost_fp",
        best["threshold"].alias("best_threshold"), best["cost"].alias("min_cost"),
        best["fn"].cast("long").alias("fn"), best["fp"].cast("long").alias("fp"),
        (best["threshold"] - F.lit(default)).alias("gap_to_default"),
    )


def optimal_thresholds_by(sweep: DataFrame, costs: DataFrame, by: list[str],
                          default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group and cost pair, the threshold of least cost, the lowest on ties.

    Each group's 91-point curve is gathered into one array (one row per
    group), and the size-checked cost pairs are attached to each group as one
    array, so group x pair rows are produced without a join.
    """
    curves = sweep.groupBy(*by).agg(F.collect_list(F.struct("threshold", "fn", "fp")).alias("_curve"))
    pairs = costs.select(F.collect_list(F.struct("setting_id", "cost_fn", "cost_fp"))).scalar()
    expanded = curves.withColumn("_pairs", pairs).select(*by, "_curve", F.explode("_pairs").alias("_p")).select(
        *by, "_curve", F.col("_p.setting_id").alias("setting_id"), F.col("_p.cost_fn").alias("cost_fn"),
        F.col("_p.cost_fp").alias("cost_fp"),
    )
    priced = F.transform(
        F.col("_curve"),
        lambda s: F.struct(
            (F.col("cost_fn") * s["fn"] + F.col("cost_fp") * s["fp"]).alias("cost"),
            s["threshold"].alias("threshold"), s["fn"].alias("fn"), s["fp"].alias("fp"),
        ),
    )
    best = F.array_min(priced)
    return expanded.select(
        *by, "setting_id", "cost_fn", "cost_fp",
        best["threshold"].alias("best_threshold"), best["cost"].alias("min_cost"),
        best["fn"].cast("long").alias("fn"), best["fp"].cast("long").alias("fp"),
        (best["threshold"] - F.lit(default)).alias("gap_to_default"),
    )


def calibration(scored: DataFrame, bins: int = 10, label: str = LABEL) -> DataFrame:
    """Predicted against observed high-risk rate per equal-width score bin on [0, 1]."""
    s = F.col("score")
    b = F.least(F.floor(s * F.lit(float(bins))).cast("int") + 1, F.lit(bins))
    return (
        scored.where(s.isNotNull())
        .groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(s).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
        .select(
            F.col("bin").cast("int").alias("bin"),
            ((F.col("bin") - 1).cast("double") / F.lit(float(bins))).alias("lower"),
            (F.col("bin").cast("double") / F.lit(float(bins))).alias("upper"),
            "customers", "mean_score", "observed_rate",
            (F.col("observed_rate") - F.col("mean_score")).alias("gap"),
        )
    )


def score_steps(scored: DataFrame, label: str = LABEL, by: list[str] | None = None,
                with_next: bool = False) -> DataFrame:
    """Per distinct score (descending): pos, neg, running tp and fp, and P, N.

    ``by`` groups the computation (e.g. per model or per shuffled feature);
    ``with_next`` adds the next (lower) score's counts as ``pos_next`` and
    ``neg_next``.
    """
    by = by or []
    y = F.col(label)
    distinct = scored.where(F.col("score").isNotNull()).groupBy(*by, "score").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    steps = running_totals(
        distinct, F.col("score"), {"tp": F.col("pos"), "fp": F.col("neg"), "j": F.lit(1)},
        partition_by=by, descending=True,
        leads={"pos_next": F.col("pos"), "neg_next": F.col("neg")} if with_next else None,
    )
    totals = distinct.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if by:
        return steps.join(totals, by)
    return steps.withColumn("P", totals.select("P").scalar()).withColumn("N", totals.select("N").scalar())


def auroc(scored: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; null without both classes."""
    by = by or []
    steps = score_steps(scored, label, by)
    pairs = F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / F.lit(2.0))
    # without ``by`` this is a global aggregate: one row even for an empty table
    agg = steps.groupBy(*by).agg(
        F.coalesce(F.first("P"), F.lit(0)).alias("positives"),
        F.coalesce(F.first("N"), F.lit(0)).alias("negatives"),
        F.sum(pairs).alias("_won"),
    )
    area = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.col("_won") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), area.alias("auroc"))


AUROC_BINS = 1 << 16


def binned_auroc(scored: DataFrame, label: str = LABEL, by: list[str] | None = None,
                 bins: int = AUROC_BINS) -> DataFrame:
    """AUROC of probabilities from per-bin class counts on [0, 1].

    Pairs within one bin count one half, so the error is at most half the
    share of positive-negative pairs that share a bin (about 1 / bins for a
    smooth score density). Each task reduces its rows to at most ``bins``
    counts per group before the shuffle, and each group's cumulation runs over
    at most ``bins`` rows, whatever the number of scored rows.
    """
    by = by or []
    y = F.col(label)
    b = F.least(F.greatest(F.floor(F.col("score") * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = scored.where(F.col("score").isNotNull()).groupBy(*by, b.alias("_bin")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    parts = [F.col(c) for c in by]
    above = Window.partitionBy(*parts).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won = F.col("neg") * (F.sum("pos").over(above) - F.col("pos") / F.lit(2.0))
    agg = counts.withColumn("_won", won).groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("_won").alias("W")
    )
    area = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("W") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*by, area.alias("auroc"))


def average_precision(scored: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """Step-wise average precision: sum of recall steps times precision, no interpolation."""
    by = by or []
    steps = score_steps(scored, label, by)
    term = F.try_divide(F.col("pos"), F.col("P")) * F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    # without ``by`` this is a global aggregate: one row even for an empty table
    out = steps.groupBy(*by).agg(F.first("P").alias("P"), F.sum(term).alias("ap"))
    return out.select(*by, F.when(F.col("P") > 0, F.col("ap")).alias("average_precision"))


def roc_curve(scored: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """ROC points per distinct score, collinear interior points dropped, from (0, 0).

    ``by`` names columns that tell several curves apart, such as the model.

    Point j is interior-collinear when the next score has the same numbers of
    positives and negatives as it does (zero second differences of fp and tp).
    """
    by = by or []
    steps = score_steps(scored, label, by, with_next=True)
    # the last point has no next score; interior points stay when the next
    # score's counts differ from theirs (non-zero second differences)
    marked = steps.withColumn(
        "keep",
        (F.col("j") == 1) | F.col("pos_next").isNull()
        | (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg")),
    ).where("keep")
    numbered = running_totals(marked, F.col("score"), {"point": F.lit(1)}, by, descending=True)
    points = numbered.select(
        *by,
        F.col("point").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = scored.sparkSession.createDataFrame([(0, float("inf"), 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    if by:
        origin = scored.select(*by).distinct().crossJoin(F.broadcast(origin))  # one row a curve
    return origin.unionByName(points)


def score_percentiles(scored: DataFrame, key: str = KEY) -> DataFrame:
    """Each row's score and the percentage of rows with a strictly lower score.

    Customers with identical profiles share a score, so the join back to the
    per-score table splits off heavy scores.
    """
    from riskframe.operators.joins import skew_safe_join

    below = strictly_below_share(scored, "score").withColumnRenamed("_value", "score")
    return skew_safe_join(scored.select(key, "score"), below, "score", "inner").select(
        key, "score", (F.col("below") * F.lit(100.0) / F.col("n")).alias("pct_below")
    )


def probe_percentiles(population: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """Place probe scores in a population: percentage of the population strictly lower.

    Many probes can share one score (the same stored profile scored again and
    again), so the join to the per-score table splits off heavy scores.
    """
    from riskframe.operators.joins import skew_safe_join

    below = strictly_below_share(population, "score", probes, "score").withColumnRenamed("_value", "score")
    return skew_safe_join(probes, below, "score", "inner").select(
        key, "score", (F.col("below") * F.lit(100.0) / F.col("n")).alias("pct_below")
    )
