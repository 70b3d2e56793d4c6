"""Fit and apply the classifiers.

Each is a standard Spark ML pipeline that includes its feature encoding, so a saved model can score raw
columns in the JVM, in both batch and streaming jobs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    ElementwiseProduct,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, xxhash64

from fraudlens.functions.classification import DEFAULT_THRESHOLD, predicted_class
from fraudlens.functions.transactions import TYPES
from fraudlens.operators.encoding import class_sizes, feature_scales, fixed_index_sql
from fraudlens.operators.partitioning import repeat_rows
from fraudlens.operators.splits import SEED
from fraudlens.schemas import MONEY_COLUMNS
from fraudlens.session import cache_memory, run_concurrently
from fraudlens.sources.workspace import cached

TYPE_INDEX = "_type_idx"
# Input features of the two random forests, in feature vector order.
FOREST_FEATURES = ("step", *MONEY_COLUMNS, TYPE_INDEX)
SERVING_FEATURES = ("step", TYPE_INDEX, *MONEY_COLUMNS)

# Logistic regression baseline: inverse L2 regularisation strength and maximum iterations.
LOGISTIC_C = 1.0
LOGISTIC_ITERATIONS = 200
# Gives probabilities accurate to about six digits. A tighter tolerance can triple the passes over the data.
LOGISTIC_TOLERANCE = 1e-7

MIN_TRAINING_TASKS = 8
TRAINING_ROWS_PER_TASK = 100_000
# Each task sends statistics for every tree node, so past this task count partitions grow instead, up to a limit.
MANY_TRAINING_TASKS = 20_000
MOST_ROWS_PER_TASK = 5_000_000
# Above this many training rows per core, a single fit saturates the cluster.
BUSY_ROWS_PER_CORE = 2 * TRAINING_ROWS_PER_TASK
# Per-row memory of a forest fit with node ID caching: binned features, plus a bootstrap count and node ID per tree.
FIT_BYTES_PER_ROW = 150
FIT_BYTES_PER_ROW_AND_TREE = 8
# Boosting caches the binned features and its last few residuals; logistic regression caches raw and scaled features.
BOOSTING_BYTES_PER_ROW = 300
LOGISTIC_BYTES_PER_ROW = 150

_CLASSIFIER_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "rawPredictionCol": "_votes",
    "probabilityCol": "_probabilities",
    "predictionCol": "_class",
}
# Declaring two classes saves Spark ML a scan, and keeps class 1 even if the training data contains no fraud.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Scorer = Callable[[DataFrame], DataFrame]


class TrainingDataError(ValueError):
    """Raised when the data is unsuitable for training."""


@dataclass(frozen=True)
class ForestSize:
    """Tree count and depth of an ensemble. The defaults match the scheduled training job's forest."""

    num_trees: int = 50
    max_depth: int = 8


SERVING_FOREST_SIZE = ForestSize(num_trees=30)
BOOSTED_SIZE = ForestSize(num_trees=20, max_depth=5)
BOOSTING_STEP = 0.3


def fit_forests(
    train: DataFrame,
    sizes: Sequence[ForestSize],
    label: str = "isfraud",
    row_count: int | None = None,
) -> list[PipelineModel]:
    """Fit an unweighted random forest of each size on the same cleaned data. Pass ``row_count`` to save a scan.

    Transaction types are indexed by descending frequency, with an extra index for null and unseen values.
    """
    row_count = row_count or train.count()
    with cached(repartition_for_training(train, label, row_count)) as df:
        fit = partial(_fit_trees, df, _fit_type_indexer(df), FOREST_FEATURES, label)
        forests = (_build_forest(train.sparkSession, size, row_count) for size in sizes)
        return run_fits(
            train.sparkSession, [partial(fit, forest) for forest in forests], row_count
        )


def fit_forest(
    train: DataFrame,
    size: ForestSize = ForestSize(),
    label: str = "isfraud",
    row_count: int | None = None,
) -> PipelineModel:
    """Fit a single random forest fraud classifier."""
    return fit_forests(train, [size], label, row_count)[0]


def fit_serving_forest(
    train: DataFrame,
    label: str,
    size: ForestSize = SERVING_FOREST_SIZE,
    row_count: int | None = None,
) -> PipelineModel:
    """Fit the scoring service's compact forest. Types have fixed indices, and unknown types map to the first."""
    encoder = SQLTransformer(
        statement=f"SELECT *, {fixed_index_sql('type', TYPES)} AS {TYPE_INDEX} FROM __THIS__"
    )
    row_count = row_count or train.count()
    with cached(
        repartition_for_training(train, label, row_count, has_copies=True)
    ) as df:
        return _fit_trees(
            df,
            encoder,
            SERVING_FEATURES,
            label,
            _build_forest(train.sparkSession, size, row_count),
        )


def fit_boosted_trees(
    train: DataFrame, label: str, row_count: int | None = None
) -> PipelineModel:
    """Fit gradient-boosted trees on the same features as the random forest."""
    params = {
        "maxIter": BOOSTED_SIZE.num_trees,
        "maxDepth": BOOSTED_SIZE.max_depth,
        "stepSize": BOOSTING_STEP,
    }
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", seed=SEED, **params)
    with cached(repartition_for_training(train, label, row_count)) as df:
        return _fit_trees(
            df,
            _fit_type_indexer(df),
            FOREST_FEATURES,
            label,
            gbt.setProbabilityCol("_probabilities"),
        )


def fit_transaction_logistic(train: DataFrame, label: str) -> PipelineModel:
    """Run ``fit_logistic`` on the random forest's features, with the type one-hot encoded instead of indexed."""
    indicators = {f"_is_{name.lower()}": f"int(type <=> '{name}')" for name in TYPES}
    indicator_sql = ", ".join(f"{expr} AS {name}" for name, expr in indicators.items())
    encoder = SQLTransformer(statement=f"SELECT *, {indicator_sql} FROM __THIS__")
    model = fit_logistic(
        encoder.transform(train), ["step", *MONEY_COLUMNS, *indicators], label
    )
    return PipelineModel([encoder, *model.stages])


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    tolerance: float = LOGISTIC_TOLERANCE,
    balanced: bool = True,
) -> PipelineModel:
    """Fit a logistic regression on features scaled to unit variance, optionally with ``balanced`` class weights.

    The objective is C times the weighted sum of log losses plus half the squared L2 norm of the coefficients.
    Spark ML minimises the weighted mean instead, and the weights sum to n, so ``regParam`` is 1 / (C * n).
    """
    with cached(train.select(*features, label)) as df:
        num_neg, num_pos = require_both_classes(df, label)
        total = num_neg + num_pos
        scale_factors = Vectors.dense(
            [1 / scale for scale in feature_scales(df, features).values()]
        )
        encoders = [
            VectorAssembler(inputCols=list(features), outputCol="_unscaled"),
            ElementwiseProduct(
                scalingVec=scale_factors, inputCol="_unscaled", outputCol="_features"
            ),
        ]
        weight = (
            total / (2 * when(col(label) == 1, float(num_pos)).otherwise(num_neg))
            if balanced
            else lit(1.0)
        )
        weighted_df = (
            PipelineModel(encoders)
            .transform(df)
            .withColumns({"_label": col(label), "_weight": weight})
        )
        regression = LogisticRegression(
            family="binomial",
            weightCol="_weight",
            regParam=1 / (LOGISTIC_C * total),
            standardization=False,
            maxIter=LOGISTIC_ITERATIONS,
            tol=tolerance,
            **_CLASSIFIER_COLUMNS,
        )
        return PipelineModel(
            [*encoders, _prepare_for_scoring(regression.fit(weighted_df))]
        )


def require_both_classes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts of classes 0 and 1. Raise ``TrainingDataError`` if either is empty."""
    num_neg, num_pos = class_sizes(rows, label)
    if not (num_neg and num_pos):
        raise TrainingDataError(
            f"training needs both classes, but has {num_neg} rows of 0 and {num_pos} of 1"
        )
    return num_neg, num_pos


def logistic_features(model: PipelineModel) -> list[str]:
    """Return the input columns of a ``fit_logistic`` model, in order."""
    return model.stages[0].getInputCols()


def logistic_terms(model: PipelineModel) -> list[dict[str, str | float]]:
    """Return a ``fit_logistic`` model's ``term``, ``feature_scale`` and ``coefficient`` per feature, intercept last."""
    _, scaler, regression = model.stages
    terms = [
        *zip(
            logistic_features(model),
            1 / scaler.getScalingVec().toArray(),
            regression.coefficients.toArray(),
        ),
        ("intercept", 1.0, regression.intercept),
    ]
    return [
        {"term": name, "feature_scale": float(scale), "coefficient": float(coef)}
        for name, scale, coef in terms
    ]


def score(
    model: PipelineModel,
    rows: DataFrame,
    cut: float = DEFAULT_THRESHOLD,
    inclusive: bool = False,
) -> DataFrame:
    """Add the fraud ``probability`` and the 0/1 ``prediction``. The model's numeric inputs must be finite."""
    scored_df = model.transform(rows).select(
        *rows.columns, vector_to_array("_probabilities")[1].alias("probability")
    )
    return scored_df.withColumn(
        "prediction", predicted_class("probability", cut, inclusive)
    )


def score_valid_requests(
    model: PipelineModel,
    df: DataFrame,
    numeric_cols: Sequence[str],
    inclusive: bool = False,
) -> DataFrame:
    """Score the requests whose ``errors`` are empty, keep the others with null scores, and add ``status``.

    Rejected rows pass through the model with ``numeric_cols`` set to zero, so the input is read only once.
    """
    is_valid = col("errors") == ""
    filled_df = df.withColumns(
        {name: when(is_valid, col(name)).otherwise(0.0) for name in numeric_cols}
    )
    results = {
        name: when(is_valid, col(name)) for name in ("probability", "prediction")
    }
    status = when(is_valid, "scored").otherwise("rejected")
    return (
        score(model, filled_df, inclusive=inclusive)
        .withColumns({**results, "status": status})
        .drop(*numeric_cols)
    )


def run_fits(
    spark: SparkSession, fits: Sequence[Callable[[], Any]], row_count: int
) -> list[Any]:
    """Run independent fits of up to ``row_count`` rows each, concurrently if small and sequentially if large.

    Each tree fit caches its own copy of the data, with several values per row and tree. Large fits leave no
    idle cores, so running them concurrently would only spill each other's cached data to disk.
    """
    if row_count > BUSY_ROWS_PER_CORE * spark.sparkContext.defaultParallelism:
        return [fit() for fit in fits]
    return run_concurrently(spark, fits)


def run_fits_within_memory(
    spark: SparkSession, fits: Sequence[Callable[[], Any]], cached_bytes: int
) -> list[Any]:
    """Run independent fits concurrently if their total ``cached_bytes`` fit in memory, otherwise sequentially.

    A fit scans its cached data many times, and each scan has to re-read anything another fit evicted to disk.
    """
    if cached_bytes > cache_memory(spark):
        return [fit() for fit in fits]
    return run_concurrently(spark, fits)


def estimate_forest_bytes(size: ForestSize, row_count: int) -> int:
    """Estimate the memory needed to fit a random forest with node ID caching."""
    return row_count * (FIT_BYTES_PER_ROW + FIT_BYTES_PER_ROW_AND_TREE * size.num_trees)


def num_training_partitions(row_count: int) -> int:
    """Compute the partition count from the row count alone, so training is reproducible on any cluster."""
    target_partitions = min(
        math.ceil(row_count / TRAINING_ROWS_PER_TASK), MANY_TRAINING_TASKS
    )
    return max(
        MIN_TRAINING_TASKS, target_partitions, math.ceil(row_count / MOST_ROWS_PER_TASK)
    )


def repartition_for_training(
    train: DataFrame, label: str, row_count: int | None = None, has_copies: bool = False
) -> DataFrame:
    """Select the training columns, partitioned and sorted deterministically by row values.

    A random forest draws its bootstrap samples by row position. With a fixed layout the same data gives the
    same model, regardless of input files, cluster or executor failures. Cleaned rows are distinct, so one
    shuffle on all columns distributes them evenly. If ``has_copies`` is set, duplicate rows are counted and
    then re-expanded, so that a heavily duplicated row does not skew a single partition.
    """
    input_cols = ["step", "type", *MONEY_COLUMNS, label]
    num_partitions = num_training_partitions(row_count or train.count())
    if has_copies:
        df = repeat_rows(
            train.groupBy(*input_cols).agg(count("*").alias("_copies")),
            "_copies",
            num_partitions,
        )
    else:
        df = train.select(
            *input_cols, xxhash64(*train.columns).alias("_place")
        ).repartition(num_partitions, "_place")
    return df.select(input_cols).sortWithinPartitions(*input_cols)


def _fit_type_indexer(rows: DataFrame) -> Transformer:
    return StringIndexer(
        inputCol="type", outputCol=TYPE_INDEX, handleInvalid="keep"
    ).fit(rows)


def _build_forest(spark: SparkSession, size: ForestSize, row_count: int) -> Estimator:
    """Build a random forest estimator, caching node IDs if memory allows. Caching does not affect the model.

    The cache avoids traversing the trees at every level, but is rewritten at each one. If it spills to disk, its
    last few versions take more space than the training data, and the I/O costs as much as the traversals.
    """
    fits_in_memory = estimate_forest_bytes(size, row_count) <= cache_memory(spark)
    return RandomForestClassifier(
        numTrees=size.num_trees,
        maxDepth=size.max_depth,
        seed=SEED,
        cacheNodeIds=fits_in_memory,
        **_CLASSIFIER_COLUMNS,
    )


def _fit_trees(
    rows: DataFrame,
    encoder: Transformer,
    features: Sequence[str],
    label: str,
    ensemble: Estimator,
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    train_df = assembler.transform(encoder.transform(rows)).select(
        "_features", col(label).cast("double").alias("_label", metadata=_TWO_CLASSES)
    )
    return PipelineModel(
        [encoder, assembler, _prepare_for_scoring(ensemble.fit(train_df))]
    )


def _prepare_for_scoring(
    model: ProbabilisticClassificationModel,
) -> ProbabilisticClassificationModel:
    """Configure the model to output only probabilities, and drop its training summary.

    The summary would be shipped to every scoring task. It references the session, and Spark 4.1 cannot
    serialise a session that has observed a metric. There is no public API to drop it, which is why the package
    pins PySpark's minor version.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model.setRawPredictionCol("").setPredictionCol("")
