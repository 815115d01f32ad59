"""Run the collector, the scorer and the latest-state table as one streaming service.

Three queries read the same landing folder, each with its own checkpoint
under ``work_root``: the ingest appends observations to the store, the scorer
appends scored first readings to the history, and the state query keeps one
latest reading per station. With ``available_now`` each drains what has
landed and stops; otherwise they poll on a processing-time trigger until
stopped. Restart the service to pick up a retrained model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerostat.streaming import ingest, scoring, state


@dataclass(frozen=True)
class ServicePaths:
    """Where the service keeps its tables and checkpoints."""

    store: str
    history: str
    latest: str
    checkpoints: str

    @classmethod
    def under(cls, work_root: str) -> "ServicePaths":
        root = work_root.rstrip("/")
        return cls(f"{root}/observations", f"{root}/history", f"{root}/latest_state", f"{root}/checkpoints")


def start_service(spark: SparkSession, landing_root: str, model_path: str, paths: ServicePaths,
                  available_now: bool = False, processing_time: str = "10 seconds",
                  max_files_per_trigger: int | None = None,
                  max_file_age: str | None = None) -> list[StreamingQuery]:
    """Start the three streaming queries and return them."""
    common = dict(max_files_per_trigger=max_files_per_trigger, available_now=available_now,
                  processing_time=processing_time, max_file_age=max_file_age)
    return [
        ingest.start_ingest(spark, landing_root, paths.store, f"{paths.checkpoints}/ingest", **common),
        scoring.start_scoring(spark, landing_root, model_path, paths.history,
                              f"{paths.checkpoints}/scoring", **common),
        state.start_latest_state(spark, landing_root, paths.latest, f"{paths.checkpoints}/latest", **common),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
