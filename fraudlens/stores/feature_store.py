"""Feature store for the latest feature values: one table per view, with one row per key."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fraudlens.functions.timestamps import timestamp
from fraudlens.operators.features import (
    DerivedView,
    FeatureRequest,
    FeatureView,
    snapshot,
)
from fraudlens.operators.joins import table_diff
from fraudlens.session import run_concurrently
from fraudlens.sources.incremental import IncrementalTable, upsert_by_key

log = logging.getLogger(__name__)


def create_snapshot_table(
    spark: SparkSession, path: str, view: FeatureView, history_schema: StructType
) -> IncrementalTable:
    """Create a table that keeps the latest row per key, regardless of arrival order.

    Column types come from ``history_schema``.
    """
    order_columns = (view.event_time, view.created_time)
    schema = StructType(
        [history_schema[name] for name in (*view.keys, *order_columns, *view.features)]
    )
    return IncrementalTable(
        spark, path, schema, upsert_by_key(view.keys, order_columns)
    )


class FeatureStore:
    """Snapshots of ``views`` stored under ``path`` and loaded from ``histories``, which is keyed by view name.

    Each load commits its rows and end time atomically. A load that fails midway leaves the previous
    snapshot readable and is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        views: Sequence[FeatureView | DerivedView],
        histories: Mapping[str, DataFrame],
    ):
        self._spark = spark
        self._views = views
        self._histories = histories
        self._tables = {
            view: create_snapshot_table(
                spark, f"{path}/{view.name}", view, histories[view.name].schema
            )
            for view in views
            if isinstance(view, FeatureView)
        }

    def read(self, view: FeatureView) -> DataFrame:
        """Read the stored snapshot of a view."""
        return self._tables[view].read()

    def loaded_until(self, view: FeatureView) -> datetime | None:
        """Return the end time of the view's last load, or None if it has never been loaded."""
        label = self._tables[view].last_label()
        return datetime.fromisoformat(label) if label else None

    def rebuild(self, end: datetime) -> None:
        """Overwrite each snapshot with the rows valid as of ``end``."""
        run_concurrently(
            self._spark, [partial(self._rebuild, view, end) for view in self._tables]
        )

    def refresh(self, end: datetime) -> None:
        """Upsert the rows created by ``end`` whose event time is between the last load's end time and ``end``.

        The first load looks back one TTL. Only that time range is read and only its keys are written,
        so a late-arriving, backdated row is missed until a ``rebuild``. Stored rows never expire.
        """
        run_concurrently(
            self._spark, [partial(self._refresh, view, end) for view in self._tables]
        )

    def lookup(self, entities_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the stored and derived features, referenced as ``view:feature``, to a DataFrame of entity keys."""
        request = FeatureRequest(self._views, features)
        return request.current(
            entities_df, {view.name: self.read(view) for view in request.stored}
        )

    def audit(self, view: FeatureView) -> DataFrame:
        """Return the keys whose stored row differs from the expected row as of the last load's end time.

        ``problem`` is ``missing`` or ``stale`` for late or backdated history, and ``expired`` for a row past
        its TTL. A ``rebuild`` fixes all three.
        """
        end = self.loaded_until(view)
        if end is None:
            raise LookupError(f"{view.name} has never been loaded")
        expected_df = snapshot(self._histories[view.name], view, end)
        diff_df = table_diff(
            self.read(view),
            expected_df,
            view.keys,
            (view.event_time, view.created_time),
        )
        problem = (
            when(col("old").isNull(), "missing")
            .when(col("new").isNull(), "expired")
            .otherwise("stale")
        )
        return diff_df.filter(col("change") != "keep").select(
            *view.keys,
            problem.alias("problem"),
            col("old")[view.event_time].alias("stored_timestamp"),
            col("new")[view.event_time].alias("due_timestamp"),
        )

    def _rebuild(self, view: FeatureView, end: datetime) -> None:
        self._tables[view].replace(
            snapshot(self._histories[view.name], view, end), end.isoformat()
        )
        log.info("rebuilt %s as of %s", view.name, end)

    def _refresh(self, view: FeatureView, end: datetime) -> None:
        start = self.loaded_until(view)
        if start is not None and end <= start:
            log.info("%s is loaded until %s already", view.name, start)
            return
        history_df = self._histories[view.name].filter(
            col(view.created_time) <= timestamp(end)
        )
        self._tables[view].append(
            snapshot(history_df, view, end, start), end.isoformat()
        )
        log.info("loaded %s from %s to %s", view.name, start or end - view.ttl, end)
