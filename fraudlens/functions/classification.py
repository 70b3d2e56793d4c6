"""Probability thresholding and confusion matrix metrics for binary classification."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from fraudlens.functions.numeric import as_column, ratio_or_zero

DEFAULT_THRESHOLD = 0.5
COUNT_COLUMNS = ("tp", "fp", "fn", "tn")


def is_probability(score: Column | str) -> Column:
    """Check whether the score is in [0, 1]. False for NaN."""
    return as_column(score).between(0.0, 1.0)


def predicted_class(
    score: Column | str, cut: float = DEFAULT_THRESHOLD, inclusive: bool = False
) -> Column:
    """Return 1 above the threshold ``cut`` (or at it, if ``inclusive``), else 0. Null for an invalid probability."""
    score = as_column(score)
    return when(
        is_probability(score), (score >= cut if inclusive else score > cut).cast("int")
    )


def count_confusion(
    label: Column | str, prediction: Column | str, prefix: str = ""
) -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` aggregates from two 0/1 columns, with 1 as the positive class."""
    label, prediction = as_column(label), as_column(prediction)
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((label == y) & (prediction == p)).alias(prefix + name)
        for name, (y, p) in cells.items()
    ]


@dataclass(frozen=True, eq=False)
class Confusion:
    """Positive-class metrics computed from confusion matrix counts. Division by zero returns 0 unless noted."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def from_columns(cls, prefix: str = "") -> "Confusion":
        """Build an instance from the columns produced by ``count_confusion``."""
        return cls(*(col(prefix + name) for name in COUNT_COLUMNS))

    def columns(self, *metrics: str) -> list[Column]:
        """Return the requested metrics as columns aliased by metric name."""
        return [getattr(self, metric).alias(metric) for metric in metrics]

    @property
    def negative_class(self) -> "Confusion":
        """The confusion matrix with class 0 treated as the positive class."""
        return Confusion(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    @property
    def support(self) -> Column:
        return self.tp + self.fn

    @property
    def row_count(self) -> Column:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def occurs(self) -> Column:
        """Whether the class appears in the labels or the predictions."""
        return self.tp + self.fp + self.fn > 0

    @property
    def accuracy(self) -> Column:
        return ratio_or_zero(self.tp + self.tn, self.row_count)

    @property
    def precision(self) -> Column:
        return ratio_or_zero(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return ratio_or_zero(self.tp, self.support)

    @property
    def f1(self) -> Column:
        return ratio_or_zero(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def true_positive_rate(self) -> Column:
        """Same as recall, but null if there are no positive labels."""
        return try_divide(self.tp, self.support)

    @property
    def false_positive_rate(self) -> Column:
        """Fraction of negatives predicted positive; null if there are no negative labels."""
        return try_divide(self.fp, self.fp + self.tn)

    @property
    def hard_auc(self) -> Column:
        """ROC AUC of the hard predictions (mean per-class recall); 0 if the labels contain only one class."""
        return ratio_or_zero(
            self.true_positive_rate + self.negative_class.true_positive_rate, lit(2)
        )

    @property
    def weighted_precision(self) -> Column:
        return self.weighted("precision")

    @property
    def weighted_recall(self) -> Column:
        """Support-weighted recall, which equals accuracy."""
        return self.accuracy

    @property
    def weighted_f1(self) -> Column:
        return self.weighted("f1")

    def weighted(self, metric: str) -> Column:
        """Return the support-weighted average of a metric over both classes."""
        pos_term, neg_term = (
            getattr(matrix, metric) * matrix.support
            for matrix in (self, self.negative_class)
        )
        return ratio_or_zero(pos_term + neg_term, self.row_count)

    def macro(self, metric: str) -> Column:
        """Return the macro average of a metric over the classes present in the labels or predictions."""
        negative = self.negative_class
        num_classes = self.occurs.cast("int") + negative.occurs.cast("int")
        return ratio_or_zero(
            getattr(self, metric) + getattr(negative, metric), num_classes
        )
