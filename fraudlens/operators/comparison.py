"""Compare champion and challenger models on the same examples, and decide whether to promote the challenger.

``pair_counts`` aggregates the paired predictions (``y_true``, ``champion_class``, ``challenger_class``) once.
The metrics, McNemar's test and the bootstrap all use those counts, so their cost does not grow with
the number of examples.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    pandas_udf,
    struct,
    when,
)

from fraudlens.functions.classification import (
    Confusion,
    count_confusion,
    predicted_class,
)
from fraudlens.functions.numeric import ratio_or_zero
from fraudlens.functions.statistics import chi_square_tail, mcnemar_statistic
from fraudlens.operators.evaluation import LABEL, SCORE, filter_valid_predictions
from fraudlens.operators.lookups import lookup
from fraudlens.operators.models import Scorer
from fraudlens.operators.splits import SEED
from fraudlens.operators.versions import (
    ARCHIVE,
    PROMOTE,
    SKIP,
    get_champion_and_challenger,
    get_latest_per_stage,
)
from fraudlens.sources.workspace import materialise

# Number of bootstrap resamples, and the significance level of McNemar's test.
RESAMPLES = 1_000
ALPHA = 0.05

AGREEMENT_COLUMNS = (
    "both_right",
    "only_challenger_right",
    "only_champion_right",
    "both_wrong",
)
# Maps each compared metric to the ``Confusion`` attribute that computes it.
COMPARED_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1": "f1",
    "auc": "hard_auc",
}


def pair_stored_predictions(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair valid champion and challenger predictions by model and example, using the champion's label.

    A single aggregation deduplicates and pairs the rows. Examples missing from either side are dropped.
    """
    roles = get_latest_per_stage(versions).where(col("model_role").isNotNull())
    runs = materialise(roles.select("run_id", "model_name", "model_role"))
    scored = lookup(filter_valid_predictions(predictions), "run_id", runs)

    def get_role_value(role: str, value: Column) -> Column:
        return F.max(when(col("model_role") == role, value))

    pairs = scored.groupBy("model_name", "example_id").agg(
        get_role_value("champion", col(LABEL)).alias("y_true"),
        get_role_value("champion", predicted_class(SCORE)).alias("champion_class"),
        get_role_value("challenger", predicted_class(SCORE)).alias("challenger_class"),
    )
    return pairs.dropna(subset=["champion_class", "challenger_class"])


def pair_model_predictions(
    df: DataFrame, label: str, champion: Scorer, challenger: Scorer
) -> DataFrame:
    """Score each row with both models in one pass, pairing the predictions without an ID or a join."""
    champion_scored = (
        champion(df).withColumnRenamed("prediction", "champion_class").drop(SCORE)
    )
    pairs = challenger(champion_scored)
    return pairs.select(
        col(label).alias("y_true"),
        "champion_class",
        col("prediction").alias("challenger_class"),
    )


def pair_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute both models' confusion counts, their agreement table and their shared true positives per group."""
    y_true = col("y_true")
    champion_ok = col("champion_class") == y_true
    challenger_ok = col("challenger_class") == y_true
    agreement = (
        champion_ok & challenger_ok,
        ~champion_ok & challenger_ok,
        champion_ok & ~challenger_ok,
        ~champion_ok & ~challenger_ok,
    )
    return pairs.groupBy(*by).agg(
        *count_confusion(y_true, "champion_class", "champion_"),
        *count_confusion(y_true, "challenger_class", "challenger_"),
        *(
            count_if(condition).alias(name)
            for condition, name in zip(agreement, AGREEMENT_COLUMNS)
        ),
        count_if((y_true == 1) & champion_ok & challenger_ok).alias("caught_by_both"),
    )


def metric_differences(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand ``pair_counts`` into one row per metric with both models' values and the challenger's gain."""
    champion = Confusion.from_columns("champion_")
    challenger = Confusion.from_columns("challenger_")
    metric_structs = (
        struct(
            lit(name).alias("metric"),
            getattr(champion, attribute).alias("champion_value"),
            getattr(challenger, attribute).alias("challenger_value"),
        )
        for name, attribute in COMPARED_METRICS.items()
    )
    metrics = counts.select(*by, inline(array(*metric_structs)))
    return metrics.withColumn(
        "difference", col("challenger_value") - col("champion_value")
    )


def with_mcnemar(counts: DataFrame) -> DataFrame:
    """Add McNemar's ``statistic`` and its ``p_value`` to ``pair_counts``."""
    statistic = mcnemar_statistic(
        col("only_challenger_right"), col("only_champion_right")
    )
    return counts.withColumn("statistic", statistic).withColumn(
        "p_value", chi_square_tail(col("statistic"))
    )


def with_recall_interval(
    counts: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Add the challenger's recall gain to ``pair_counts``, with its bootstrap mean and 95% confidence interval.

    Each pair is a fraud detected only by the challenger, only by the champion, any other fraud or a non-fraud.
    Resampling n pairs with replacement only changes the counts of these four categories, which follow
    a multinomial distribution. Sampling the counts directly gives the exact paired bootstrap at a fixed cost
    per group, independent of row order.
    """
    if resamples < 1:
        raise ValueError("the bootstrap needs at least one resample")

    @pandas_udf("diff_mean double, ci_low double, ci_high double")
    def bootstrap(counts_batch: pd.Series) -> pd.DataFrame:
        intervals = []
        for category_counts in counts_batch:
            num_pairs = int(category_counts.sum())
            rng = np.random.default_rng([seed, *category_counts.tolist()])
            tp_gained, tp_lost, concordant, _ = rng.multinomial(
                num_pairs, category_counts / max(num_pairs, 1), size=resamples
            ).T
            recall_diffs = (tp_gained - tp_lost) / np.maximum(
                tp_gained + tp_lost + concordant, 1
            )
            intervals.append(
                (recall_diffs.mean(), *np.percentile(recall_diffs, [2.5, 97.5]))
            )
        return pd.DataFrame(intervals, columns=["diff_mean", "ci_low", "ci_high"])

    confusion = Confusion.from_columns("champion_")
    tp_gained, tp_lost = (
        col(f"{role}_tp") - col("caught_by_both") for role in ("challenger", "champion")
    )
    category_counts = array(
        tp_gained,
        tp_lost,
        confusion.support - tp_gained - tp_lost,
        confusion.negative_class.support,
    )
    metrics = {
        "fraud_count": confusion.support,
        "recall_diff": ratio_or_zero(tp_gained - tp_lost, confusion.support),
    }
    return (
        counts.withColumns({**metrics, "_interval": bootstrap(category_counts)})
        .select("*", "_interval.*")
        .drop("_interval")
    )


def with_promotion_decision(
    counts: DataFrame, resamples: int = RESAMPLES, alpha: float = ALPHA
) -> DataFrame:
    """Add McNemar's test, the recall confidence interval and the ``decision`` to ``pair_counts``.

    The challenger is promoted only if its recall is higher, the two models differ significantly, and
    the confidence interval of its recall gain lies entirely above 0.
    """
    should_promote = (
        (col("recall_diff") > 0) & (col("p_value") < alpha) & (col("ci_low") > 0)
    )
    test_results = with_recall_interval(with_mcnemar(counts), resamples)
    return test_results.withColumn(
        "decision", when(should_promote, PROMOTE).otherwise(ARCHIVE)
    )


def gate_decisions(
    predictions: DataFrame,
    versions: DataFrame,
    resamples: int = RESAMPLES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Choose the production version of each model from stored predictions.

    A challenger without a champion is promoted untested. A model is skipped if it has no challenger, or
    no examples scored by both versions.
    """
    counts = pair_counts(pair_stored_predictions(predictions, versions), ["model_name"])
    models = get_champion_and_challenger(versions).join(
        with_promotion_decision(counts, resamples, alpha), "model_name", "left"
    )
    has_only_challenger = (
        col("challenger_version").isNotNull() & col("champion_version").isNull()
    )
    decision = when(has_only_challenger, PROMOTE).otherwise(
        coalesce("decision", lit(SKIP))
    )
    production_version = when(decision == PROMOTE, col("challenger_version")).otherwise(
        col("champion_version")
    )
    return models.select(
        "model_name",
        "champion_version",
        "challenger_version",
        "recall_diff",
        "p_value",
        "ci_low",
        decision.alias("decision"),
        production_version.alias("production_version"),
    )
