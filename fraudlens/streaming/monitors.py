"""Streaming monitors that maintain count tables by event time.

Late rows are always counted in their event-time window. Each micro-batch writes only the windows it affects.
Each function returns the current contents of its table.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fraudlens.functions.classification import COUNT_COLUMNS, Confusion
from fraudlens.functions.numeric import finite_or_zero
from fraudlens.functions.timestamps import period_start
from fraudlens.functions.transactions import type_group
from fraudlens.operators.evaluation import (
    LABEL,
    SCORE,
    confusion_counts,
    filter_valid_predictions,
)
from fraudlens.operators.messages import decode_transactions, event_second
from fraudlens.operators.throughput import OUTCOME_COUNTS, count_outcomes, ok_per_second
from fraudlens.sources.incremental import IncrementalTable, sum_by_key
from fraudlens.streaming.running import Schedule, deduplicate_stream, store_updates


def monitor_hourly_fraud(
    messages: DataFrame, target: str, checkpoint: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Aggregate message count, labelled fraud count and total amount by event hour and transaction type.

    Messages are not deduplicated, so the query is stateless and needs no state eviction.
    """
    hour_start = period_start(event_second(), timedelta(hours=1)).alias("hour_start")
    aggregations = {
        "message_count": count("*"),
        "fraud_count": count_if(col("isfraud") == 1),
        "total_amount": F.sum(finite_or_zero("amount")),
    }

    def aggregate_hourly(decoded_df: DataFrame) -> DataFrame:
        grouped = decoded_df.groupBy(hour_start, type_group().alias("type_group"))
        return grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))

    return _accumulate_counts(
        decode_transactions(messages, ["arrived_at"]),
        aggregate_hourly,
        [*aggregations],
        target,
        checkpoint,
        schedule,
    )


def monitor_model_quality(
    predictions: DataFrame,
    target: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Compute confusion counts, recall and false-positive rate per run and day from deduplicated predictions."""
    valid_df = filter_valid_predictions(predictions).withColumn(
        "score_date", col("scored_at").cast("date")
    )
    deduplicated_df = deduplicate_stream(
        valid_df, ["run_id", "example_id", "score_date", LABEL, SCORE], schedule
    )
    aggregate_daily = partial(confusion_counts, by=["run_id", "score_date"])
    daily_df = _accumulate_counts(
        deduplicated_df, aggregate_daily, COUNT_COLUMNS, target, checkpoint, schedule
    )
    confusion = Confusion.from_columns()
    return daily_df.select(
        "*",
        confusion.true_positive_rate.alias("recall"),
        *confusion.columns("false_positive_rate")
    )


def monitor_request_outcomes(
    requests: DataFrame, target: str, checkpoint: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Count successful, failed and dropped requests per interval across all callers, after deduplication."""
    deduplicated_df = deduplicate_stream(
        requests, ["request_id", "sent_at", "outcome"], schedule
    )
    counts_df = _accumulate_counts(
        deduplicated_df, count_outcomes, OUTCOME_COUNTS, target, checkpoint, schedule
    )
    return counts_df.withColumn("ok_per_second", ok_per_second())


def _accumulate_counts(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    count_columns: Sequence[str],
    target: str,
    checkpoint: str,
    schedule: Schedule,
) -> DataFrame:
    """Aggregate each micro-batch and add its ``count_columns`` to a stored table keyed by the remaining columns."""
    schema = aggregate(stream_df).schema
    key_columns = [name for name in schema.fieldNames() if name not in count_columns]
    table = IncrementalTable(
        stream_df.sparkSession, target, schema, sum_by_key(key_columns, count_columns)
    )
    store_updates(
        stream_df,
        lambda batch_df, batch_id: table.append(aggregate(batch_df), str(batch_id)),
        checkpoint,
        schedule,
    )
    return table.read()
