"""Evaluate a classifier from a table of 0/1 labels and scores, for any number of groups at once.

Rows are counted map-side, and all metrics derive from those counts. Predictions are never collected
to the driver, and metrics that need a sort use the range partitioning in ``ordering``, so a large group
does not end up in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fraudlens.functions.classification import (
    COUNT_COLUMNS,
    Confusion,
    count_confusion,
    is_probability,
    predicted_class,
)
from fraudlens.functions.numeric import holds
from fraudlens.functions.transactions import is_labelled
from fraudlens.operators.ordering import (
    RANGE,
    Ranges,
    running_total,
    with_running_aggregates,
)

LABEL = "is_fraud"
SCORE = "probability"
SCORE_BINS = 1024

# The product of two row counts overflows 64 bits at a few billion rows.
_WIDE_DECIMAL = "decimal(38, 0)"


@dataclass(frozen=True)
class PerformanceTargets:
    """Business performance requirements for a production model."""

    min_recall: Fraction = Fraction("0.9")
    max_false_positive_rate: Fraction = Fraction("0.05")
    min_auc: Fraction = Fraction("0.95")

    def are_met(self) -> Column:
        """Check a ``score_summary`` row against the targets using exact fractions. False if a class is absent."""

        def compute_margin(count_col: str, total: Column, target: Fraction) -> Column:
            return (
                col(count_col).cast(_WIDE_DECIMAL) * target.denominator
                - total * target.numerator
            )

        positives = col("positives").cast(_WIDE_DECIMAL)
        negatives = col("negatives").cast(_WIDE_DECIMAL)
        return holds(
            (positives * negatives > 0)
            & (compute_margin("tp", positives, self.min_recall) >= 0)
            & (compute_margin("fp", negatives, self.max_false_positive_rate) <= 0)
            & (
                compute_margin("half_wins", 2 * positives * negatives, self.min_auc)
                >= 0
            )
        )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the stored predictions with a 0/1 label and a score from 0 to 1."""
    return predictions.filter(is_labelled(LABEL) & is_probability(SCORE))


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one valid prediction per run and example. Rows sharing that key are assumed to be exact duplicates."""
    return (
        filter_valid_predictions(predictions)
        .select("run_id", "example_id", LABEL, SCORE)
        .distinct()
    )


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Use ``Confusion`` to derive metrics from them."""
    return scored.groupBy(*by).agg(*count_confusion(label, predicted_class(SCORE)))


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build report rows from confusion counts for each class present, accuracy, and macro and weighted averages."""
    confusion = Confusion.from_columns()
    metrics = ("precision", "recall", "f1")

    def build_row(name: str, scores: Sequence[Column], support: Column) -> Column:
        metric_cols = (score.alias(metric) for score, metric in zip(scores, metrics))
        return struct(
            lit(name).alias("report_line"), *metric_cols, support.alias("support")
        )

    def build_class_row(name: str, class_counts: Confusion) -> Column:
        return when(
            class_counts.occurs,
            build_row(name, class_counts.columns(*metrics), class_counts.support),
        )

    report_rows = array(
        build_class_row("class_0", confusion.negative_class),
        build_class_row("class_1", confusion),
        build_row("accuracy", [confusion.accuracy] * len(metrics), confusion.row_count),
        build_row(
            "macro_avg",
            [confusion.macro(metric) for metric in metrics],
            confusion.row_count,
        ),
        build_row(
            "weighted_avg",
            [confusion.weighted(metric) for metric in metrics],
            confusion.row_count,
        ),
    )
    return counts.select(*by, inline(array_compact(report_rows)))


def score_summary(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Compute the confusion counts, ``positives``, ``negatives`` and exact ROC ``auc`` per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, ties counting half,
    and is null if a class is absent. ``half_wins`` is twice the Mann-Whitney U statistic. ``ranges`` partition
    the sort key ``(*by, SCORE)``. Pass ranges sampled from a cheaper DataFrame if ``scored`` is costly to compute.
    """
    ranges = ranges or Ranges.sampled_from(scored, [*by, SCORE])
    per_score = ranges.assign(_count_by_score_level(scored, by, label, col(SCORE)))
    return _with_auc(
        _merge_cells(_merge_cells(per_score, [*by, RANGE], SCORE), by, RANGE)
    )


def binned_score_summary(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    num_bins: int = SCORE_BINS,
) -> DataFrame:
    """Approximate ``score_summary`` with an equal-width histogram per group. Pairs within a bin count as ties."""
    return _with_auc(
        _merge_cells(
            _count_by_score_level(scored, by, label, floor(col(SCORE) * num_bins)),
            by,
            SCORE,
        )
    )


def cut_for_recall(
    scored: DataFrame,
    min_recall: Fraction = PerformanceTargets.min_recall,
    by: Sequence[str] = (),
    label: str = LABEL,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Find the highest ``threshold`` that reaches ``min_recall``, and its confusion counts, per group with positives.

    Scores at or above the threshold are predicted positive. See ``score_summary`` for ``ranges``.
    """
    ranges = ranges or Ranges.sampled_from(scored, [*by, SCORE])
    per_score = scored.groupBy(*by, SCORE).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    cumulative = with_running_aggregates(
        ranges.assign(per_score),
        F.sum,
        ["positives", "negatives"],
        by=by,
        order=[SCORE],
    )
    false_negatives, true_negatives = (
        coalesce(f"{name}_before", lit(0)) for name in ("positives", "negatives")
    )
    positives = col("positives_overall")
    negatives = col("negatives_overall")

    def reaches_recall(fn_count: Column) -> Column:
        return (
            positives - fn_count
        ) * min_recall.denominator >= positives * min_recall.numerator

    return cumulative.filter(
        reaches_recall(false_negatives) & ~reaches_recall(running_total("positives"))
    ).select(
        *by,
        col(SCORE).alias("threshold"),
        (positives - false_negatives).alias("tp"),
        (negatives - true_negatives).alias("fp"),
        false_negatives.alias("fn"),
        true_negatives.alias("tn"),
    )


def _count_by_score_level(
    scored: DataFrame, by: Sequence[str], label: str, level: Column
) -> DataFrame:
    """Compute confusion counts per group and score level. All pairs within such a bucket count as ties."""
    buckets = scored.groupBy(*by, level.alias(SCORE)).agg(
        *count_confusion(label, predicted_class(SCORE))
    )
    counts = Confusion.from_columns()
    return buckets.withColumn(
        "half_wins", counts.support.cast(_WIDE_DECIMAL) * counts.negative_class.support
    )


def _merge_cells(buckets: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge each group's score buckets into one row. A bucket's positives outrank all negatives in lower buckets."""
    counts = Confusion.from_columns()
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = buckets.withColumn(
        "beaten", coalesce(F.sum(counts.negative_class.support).over(window), lit(0))
    )
    half_wins = col("half_wins") + 2 * counts.support.cast(_WIDE_DECIMAL) * col(
        "beaten"
    )
    return cumulative.groupBy(*by).agg(
        *(F.sum(n).alias(n) for n in COUNT_COLUMNS), F.sum(half_wins).alias("half_wins")
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    counts = Confusion.from_columns()
    positives = counts.support
    negatives = counts.negative_class.support
    auc = try_divide(col("half_wins").cast("double"), 2.0 * positives * negatives)
    metrics = {"positives": positives, "negatives": negatives, "auc": auc}
    return totals.fillna(0, list(COUNT_COLUMNS)).withColumns(metrics)
