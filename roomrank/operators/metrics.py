"""Evaluation of scored rows: confusion cells, error rates, ROC and AUC, MAE/RMSE.

The counts are single aggregations. The ROC curve and exact AUC first
group rows by distinct score (a partial aggregate), then take running
sums over those groups in score order with range partitions, never in
one task. The approximate AUC needs only one aggregation into a bounded
number of score bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.operators.sampling import prefix_sums


def _cell(p: int, a: int, predicted: str, actual: str):
    return F.count_if((F.col(predicted) == F.lit(p)) & (F.col(actual) == F.lit(a)))


def confusion_counts(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """One row: ``n, tn, fp, fn, tp`` (predicted against actual class)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        _cell(0, 0, predicted, actual).alias("tn"),
        _cell(1, 0, predicted, actual).alias("fp"),
        _cell(0, 1, predicted, actual).alias("fn"),
        _cell(1, 1, predicted, actual).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Exactly four rows ``(predicted, actual, n)``, zero cells included."""
    cells = confusion_counts(scored, predicted, actual)
    grid = F.array(
        *[
            F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"), F.col(name).alias("n"))
            for p, a, name in ((0, 0, "tn"), (0, 1, "fn"), (1, 0, "fp"), (1, 1, "tp"))
        ]
    )
    return cells.select(F.inline(grid))


def accuracy(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """One row ``(n, correct, accuracy)``; accuracy NULL for no rows."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(predicted) == F.col(actual)).alias("correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def misclassification_rate(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """One row ``(n, wrong, rate)`` with rate = (FP + FN) / n."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col(predicted).eqNullSafe(F.col(actual))).alias("wrong"),
    )
    return agg.withColumn("rate", F.try_divide(F.col("wrong").cast("double"), F.col("n")))


def class_error(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Two rows, actual class 0 and 1: ``(actual, n, errors, class_error)``."""
    cells = confusion_counts(scored, predicted, actual)
    rows = F.array(
        F.struct(F.lit(0).alias("actual"), (F.col("tn") + F.col("fp")).alias("n"), F.col("fp").alias("errors")),
        F.struct(F.lit(1).alias("actual"), (F.col("fn") + F.col("tp")).alias("n"), F.col("fn").alias("errors")),
    )
    out = cells.select(F.inline(rows))
    return out.withColumn("class_error", F.try_divide(F.col("errors").cast("double"), F.col("n")))


def evaluation_summary(scored: DataFrame, auc: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Cells, accuracy, error, per-class errors and AUC in one row."""
    cells = confusion_counts(scored, predicted, actual)
    auc_value = auc.select("auc").first()[0]

    def ratio(a, b):
        return F.try_divide(a.cast("double"), b)

    return cells.select(
        "n", "tn", "fp", "fn", "tp",
        ratio(F.col("tn") + F.col("tp"), F.col("n")).alias("accuracy"),
        ratio(F.col("fp") + F.col("fn"), F.col("n")).alias("error"),
        ratio(F.col("fp"), F.col("tn") + F.col("fp")).alias("neg_error"),
        ratio(F.col("fn"), F.col("fn") + F.col("tp")).alias("pos_error"),
        F.lit(auc_value).cast("double").alias("auc"),
    )


def score_counts(scored: DataFrame, score: str = "probability", actual: str = "actual", digits: int | None = 10) -> DataFrame:
    """Positives and negatives per distinct (rounded) score."""
    s = F.round(F.col(score), digits) if digits is not None else F.col(score)
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(s.alias("threshold"))
        .agg(
            F.count_if(F.col(actual) == F.lit(1)).alias("pos"),
            F.count_if(F.col(actual) == F.lit(0)).alias("neg"),
        )
    )


def class_totals(scored: DataFrame, actual: str = "actual") -> DataFrame:
    return scored.agg(
        F.count_if(F.col(actual) == F.lit(1)).alias("positives"),
        F.count_if(F.col(actual) == F.lit(0)).alias("negatives"),
    )


def _cumulative(counts: DataFrame) -> DataFrame:
    """Running positive and negative counts from the highest score down."""
    return prefix_sums(counts, [F.col("threshold").desc()], ["pos", "neg"])


def roc_curve(scored: DataFrame, score: str = "probability", actual: str = "actual", digits: int | None = 10) -> DataFrame:
    """``(threshold, fpr, tpr)`` at every distinct score, plus the (NULL, 0, 0) origin.

    At threshold t, tpr and fpr are the shares of positives and negatives
    scored at least t, so tied scores move together.
    """
    totals = class_totals(scored, actual).first()
    P, N = int(totals["positives"]), int(totals["negatives"])
    cum = _cumulative(score_counts(scored, score, actual, digits))

    def share(col: str, total: int):
        return F.col(col) / F.lit(float(total)) if total else F.lit(None).cast("double")

    points = cum.select("threshold", share("neg_cum", N).alias("fpr"), share("pos_cum", P).alias("tpr"))
    origin = cum.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        (F.lit(0.0) if N else F.lit(None).cast("double")).alias("fpr"),
        (F.lit(0.0) if P else F.lit(None).cast("double")).alias("tpr"),
    )
    return points.unionByName(origin)


def _auc_from_counts(cum: DataFrame) -> DataFrame:
    # A negative at score t is outranked by the positives scored higher
    # (pos_cum - pos) and ties with the positives at t, which count half.
    agg = cum.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") + F.col("pos") * F.lit(0.5))).alias("pairs"),
    )
    P, N = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return agg.select(
        P.alias("positives"),
        N.alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("pairs") / (P.cast("double") * N.cast("double"))).alias("auc"),
    )


def roc_auc(scored: DataFrame, score: str = "probability", actual: str = "actual", digits: int | None = 10) -> DataFrame:
    """Exact area under the ROC curve, ties counted as half: ``(positives, negatives, auc)``."""
    return _auc_from_counts(_cumulative(score_counts(scored, score, actual, digits)))


def roc_auc_by(scored: DataFrame, group: str, score: str = "probability", actual: str = "actual") -> DataFrame:
    """``(group, auc)`` of every group, from one running sum over all of them; NULL where a class is missing."""
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")
    )
    cum = prefix_sums(counts, [F.col(group).asc(), F.col("threshold").desc()], ["pos", "neg"])
    above = F.col("pos_cum") - F.col("pos")  # includes all positives of earlier groups, which the group's least value is
    found = cum.groupBy(group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.min(above).alias("earlier"),
        F.sum(F.col("neg") * (above + F.col("pos") * F.lit(0.5))).alias("pairs"),
    )
    return found.select(group, F.try_divide(F.col("pairs") - F.col("earlier") * F.col("N"), F.col("P").cast("double") * F.col("N")).alias("auc"))


def approx_roc_auc(scored: DataFrame, margin: str = "margin", actual: str = "actual", step: float = 1e-3, clamp: float = 40.0) -> DataFrame:
    """AUC from score bins: one aggregation into at most 2*clamp/step+1 bins.

    Bins are equal-width on the margin (logit) scale, which keeps small
    probabilities apart; only pairs inside one bin are counted as ties, so
    the error is at most half the share of positive-negative pairs that
    share a bin. The bin table is bounded by construction (80,001 rows at
    the defaults, whatever the input size), so its running sums are taken
    on the driver after the one distributed aggregation.
    """
    import numpy as np

    m = F.greatest(F.least(F.col(margin), F.lit(clamp)), F.lit(-clamp))
    binned = scored.where(F.col(margin).isNotNull()).withColumn("_bin", F.round(m / F.lit(step)).cast("long"))
    rows = binned.groupBy("_bin").agg(
        F.count_if(F.col(actual) == F.lit(1)).alias("pos"),
        F.count_if(F.col(actual) == F.lit(0)).alias("neg"),
    ).collect()
    rows.sort(key=lambda r: r["_bin"], reverse=True)
    pos = np.array([r["pos"] for r in rows], dtype=float)
    neg = np.array([r["neg"] for r in rows], dtype=float)
    P, N = int(pos.sum()), int(neg.sum())
    above = np.cumsum(pos) - pos
    auc = float(np.sum(neg * (above + 0.5 * pos)) / (P * N)) if P and N else None
    spark = scored.sparkSession
    return spark.createDataFrame([(P, N, auc)], "positives bigint, negatives bigint, auc double")


def rating_errors(pairs: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """``(n, mae, rmse)`` over rows where both values are present."""
    both = pairs.where(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    diff = F.col(predicted) - F.col(actual)
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )
