"""Parameters and metrics of every run, stored in a single long-format table."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.versions import to_log_entries
from fraudlens.schemas import MODEL_VERSION
from fraudlens.sources.incremental import IncrementalTable
from fraudlens.sources.workspace import create_literal_df

LOG_ENTRY_SCHEMA = "run_id bigint, kind string, name string, model_name string, version bigint, text_value string, number_value double"


def generate_run_id(*key_parts: object) -> int:
    """Hash ``key_parts`` to a deterministic 63-bit ID so retries can be detected. Random if any part is None."""
    key = "\x1f".join(
        uuid.uuid4().hex if part is None else str(part) for part in key_parts
    )
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) >> 1


@dataclass(frozen=True)
class Run:
    """The parameters and metrics of one training or validation run."""

    run_id: int
    model_name: str
    version: int | None
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]

    def as_record(self) -> dict[str, Any]:
        """Return the run as a dict keyed by ``schemas.MODEL_VERSION`` column names."""
        return {
            "run_id": self.run_id,
            "model_name": self.model_name,
            "version": self.version,
            "params": [
                {"name": name, "value": str(value)}
                for name, value in self.params.items()
            ],
            "metrics": [
                {"name": name, "value": value} for name, value in self.metrics.items()
            ],
        }


class RunLog:
    """An append-only log with one row per run, kind and name."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(spark, path, LOG_ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, runs_df: DataFrame) -> None:
        """Append runs atomically, skipping any that are already logged."""
        new_runs_df = runs_df.join(
            self.read().select("run_id").distinct(), "run_id", "left_anti"
        )
        self._table.append(to_log_entries(new_runs_df))

    def record(self, runs: Sequence[Run]) -> None:
        """Log the runs of the current job."""
        self.append(
            create_literal_df(
                self._table.spark, [run.as_record() for run in runs], MODEL_VERSION
            )
        )
