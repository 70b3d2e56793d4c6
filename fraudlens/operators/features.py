"""Feature view definitions, with point-in-time and latest-value feature retrieval."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from fraudlens.functions.timestamps import timestamp
from fraudlens.operators.joins import as_of_join, union_all


@dataclass(frozen=True)
class FeatureView:
    """A group of time-versioned features that share entity keys.

    A row is valid from its ``event_time`` for at most ``ttl``. When rows share a key and event time,
    the one with the latest ``created_time`` is treated as a correction and takes precedence.
    """

    name: str
    keys: tuple[str, ...]
    ttl: timedelta
    features: tuple[str, ...]
    event_time: str = "event_timestamp"
    created_time: str = "created"

    def record(self, features: Sequence[str] | None = None) -> Column:
        """Pack a row into a struct that sorts by recency, so nulls are never filled from an older row."""
        return struct(
            self.event_time,
            self.created_time,
            *(self.features if features is None else features),
        )


@dataclass(frozen=True)
class DerivedView:
    """Features computed on demand from stored features.

    ``derive`` receives a DataFrame with the ``inputs`` (``view:feature`` references) as top-level columns and
    returns it with the ``schema`` columns added. It can be any Spark transformation, including ``mapInPandas``.
    """

    name: str
    inputs: tuple[str, ...]
    schema: StructType
    derive: Callable[[DataFrame], DataFrame]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())

    def apply(self, df: DataFrame) -> DataFrame:
        """Run the transformation and enforce its declared schema."""
        derived_df = self.derive(df)
        missing_cols = [
            name for name in self.features if name not in derived_df.columns
        ]
        if missing_cols:
            raise ValueError(
                f"{self.name} declares but does not return {', '.join(missing_cols)}"
            )
        return derived_df.withColumns(
            {field.name: col(field.name).cast(field.dataType) for field in self.schema}
        )


def all_features(*views: FeatureView | DerivedView) -> list[str]:
    """Return the ``view:feature`` reference for every feature in the views."""
    return [f"{view.name}:{feature}" for view in views for feature in view.features]


class FeatureRequest:
    """A list of ``view:feature`` references, validated against the declared views.

    Stored features are read only if they are requested directly or required by a requested derived feature.
    """

    def __init__(
        self, views: Sequence[FeatureView | DerivedView], names: Sequence[str]
    ):
        self._known = {
            f"{view.name}:{feature}": (view, feature)
            for view in views
            for feature in view.features
        }
        self._owners: dict[str, str] = {}
        self._derived: list[DerivedView] = []
        self.stored: dict[FeatureView, list[str]] = {}
        self.columns = [self._add(name) for name in dict.fromkeys(names)]

    def _add(self, name: str) -> str:
        if name not in self._known:
            raise ValueError(
                f"unknown feature {name!r}; the views offer {', '.join(self._known)}"
            )
        view, feature = self._known[name]
        if feature in self._owners:
            if self._owners[feature] != view.name:
                raise ValueError(
                    f"{feature!r} is needed from both {self._owners[feature]} and {view.name}"
                )
            return feature
        self._owners[feature] = view.name
        if isinstance(view, FeatureView):
            self.stored.setdefault(view, []).append(feature)
        elif view not in self._derived:
            for dependency in view.inputs:
                self._add(dependency)
            self._derived.append(view)
        return feature

    def historical(
        self,
        entity_df: DataFrame,
        histories: Mapping[str, DataFrame],
        time_col: str = "event_timestamp",
    ) -> DataFrame:
        """Add the features to each entity row as of its ``time_col``. ``histories`` is keyed by view name."""
        df = entity_df
        for keys in dict.fromkeys(view.keys for view in self.stored):
            view_features = {
                view: features
                for view, features in self.stored.items()
                if view.keys == keys
            }
            df = with_unexpired_records(df, histories, view_features, time_col)
        return self._answer(df, entity_df.columns)

    def current(
        self, entity_df: DataFrame, snapshots: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add the features to each entity row from ``snapshots`` (one row per key), keyed by view name."""
        df = entity_df
        for view in self.stored:
            df = df.join(self._records(view, snapshots), list(view.keys), "left")
        return self._answer(df, entity_df.columns)

    def current_for_all(self, snapshots: Mapping[str, DataFrame]) -> DataFrame:
        """Return the features for every key in any snapshot. All views must have the same join keys."""
        keys = _shared_keys(list(self.stored))
        records_df = union_all([self._records(view, snapshots) for view in self.stored])
        wide_df = records_df.groupBy(*keys).agg(
            *(F.max(view.name).alias(view.name) for view in self.stored)
        )
        return self._answer(wide_df, keys)

    def _records(
        self, view: FeatureView, snapshots: Mapping[str, DataFrame]
    ) -> DataFrame:
        return snapshots[view.name].select(
            *view.keys, view.record(self.stored[view]).alias(view.name)
        )

    def _answer(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        conflicting_cols = [name for name in passthrough_cols if name in self._owners]
        if conflicting_cols:
            raise ValueError(
                f"the rows already have a column named {', '.join(conflicting_cols)}"
            )
        stored_cols = [
            col(view.name)[name].alias(name)
            for view, names in self.stored.items()
            for name in names
        ]
        df = df.select(*passthrough_cols, *stored_cols)
        for view in self._derived:
            df = view.apply(df)
        return df.select(*passthrough_cols, *self.columns)


def with_latest_records(
    df: DataFrame,
    histories: Mapping[str, DataFrame],
    view_features: Mapping[FeatureView, Sequence[str]],
    time_col: str,
    needs_expired: bool = True,
) -> DataFrame:
    """Add a column named after each view with its latest record at or before ``time_col``, ignoring the TTL.

    The time range of ``df`` is pushed down to the history scans, so records after the last lookup are
    skipped. If ``needs_expired`` is false, records that expired before the first lookup are skipped too.
    """
    min_time, max_time = df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    earliest, latest = (
        lit(bound).cast(df.schema[time_col].dataType) for bound in (min_time, max_time)
    )
    records = {}
    for view, features in view_features.items():
        event_ts = col(view.event_time)
        in_range = (
            event_ts <= latest
            if needs_expired
            else event_ts.between(earliest - lit(view.ttl), latest)
        )
        pruned_df = histories[view.name].where(in_range)
        records[view.name] = pruned_df.select(
            *view.keys, view.record(features).alias(view.name), event_ts.alias(time_col)
        )
    return as_of_join(df, records, _shared_keys(list(view_features)), time_col)


def with_unexpired_records(
    df: DataFrame,
    histories: Mapping[str, DataFrame],
    view_features: Mapping[FeatureView, Sequence[str]],
    time_col: str,
) -> DataFrame:
    """Like ``with_latest_records``, but records older than their view's TTL are set to null."""
    unexpired_cols = {
        view.name: null_if_expired(col(view.name), view, time_col)
        for view in view_features
    }
    return with_latest_records(
        df, histories, view_features, time_col, needs_expired=False
    ).withColumns(unexpired_cols)


def null_if_expired(record: Column, view: FeatureView, time_col: str) -> Column:
    """Return the record if its age at ``time_col`` is at most the view's TTL, otherwise null."""
    return when(record[view.event_time] >= col(time_col) - lit(view.ttl), record)


def deduplicate_history(history_df: DataFrame, view: FeatureView) -> DataFrame:
    """Keep the most recently created row for each key and event time."""
    latest = F.max(struct(view.created_time, *view.features)).alias("record")
    return (
        history_df.groupBy(*view.keys, view.event_time)
        .agg(latest)
        .select(*view.keys, view.event_time, "record.*")
    )


def get_latest_records(history_df: DataFrame, view: FeatureView) -> DataFrame:
    """Return the latest full row per key, by event time and then created time. Uses map-side aggregation."""
    return (
        history_df.groupBy(*view.keys)
        .agg(F.max(view.record()).alias("record"))
        .select(*view.keys, "record.*")
    )


def snapshot(
    history_df: DataFrame,
    view: FeatureView,
    end: datetime,
    start: datetime | None = None,
) -> DataFrame:
    """Return the latest row per key with an event time in ``[start, end]``. ``start`` defaults to ``end - ttl``."""
    in_range = col(view.event_time).between(
        timestamp(start or end - view.ttl), timestamp(end)
    )
    return get_latest_records(history_df.where(in_range), view)


def _shared_keys(views: Sequence[FeatureView]) -> tuple[str, ...]:
    if len({view.keys for view in views}) != 1:
        raise ValueError(
            f"views {', '.join(view.name for view in views)} must have the same keys"
        )
    return views[0].keys
