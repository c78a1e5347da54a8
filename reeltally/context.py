"""Run metadata (trigger source, ids and timestamps) recorded in summaries and lineage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default trigger sources and run ids for local and scheduled runs.
LOCAL_TRIGGER = "local-trigger"
LOCAL_RUN_ID = "local-run"
SCHEDULER_TRIGGER = "airflow"
SCHEDULER_RUN_ID = "airflow-run"


@dataclass(frozen=True)
class RunContext:
    """Metadata for a pipeline run. Every row in the run shares the same `run_time` timestamp."""

    run_time: datetime
    trigger_source: str
    run_id: str
    scheduled_at: datetime
    dag_id: str | None

    @classmethod
    def create(
        cls,
        run_time: datetime | None = None,
        *,
        trigger_source: str | None = None,
        run_id: str | None = None,
        scheduled_at: datetime | None = None,
        dag_id: str | None = None,
    ) -> RunContext:
        """Create a context with defaults for omitted values. A DAG id indicates a scheduled run."""
        run_time = run_time or datetime.now(timezone.utc)
        if dag_id:
            trigger_source = SCHEDULER_TRIGGER
            run_id = run_id or SCHEDULER_RUN_ID
        return cls(
            run_time,
            LOCAL_TRIGGER if trigger_source is None else trigger_source,
            LOCAL_RUN_ID if run_id is None else run_id,
            scheduled_at or run_time,
            dag_id or None,
        )


def context_columns() -> dict[str, Column]:
    """Return column expressions that apply the `RunContext.create` rules to a run history table."""
    is_scheduled = F.col("dag_id") != ""

    def choose_by_trigger(scheduled_value: Column, local_value: Column) -> Column:
        return F.when(is_scheduled, scheduled_value).otherwise(local_value)

    return {
        "run_id": choose_by_trigger(
            F.coalesce(F.nullif("run_id", F.lit("")), F.lit(SCHEDULER_RUN_ID)),
            F.coalesce("run_id", F.lit(LOCAL_RUN_ID)),
        ),
        "trigger_source": choose_by_trigger(
            F.lit(SCHEDULER_TRIGGER), F.coalesce("trigger_source", F.lit(LOCAL_TRIGGER))
        ),
        "scheduled_at": F.coalesce("scheduled_at", "started_at"),
        "dag_id": F.when(is_scheduled, F.col("dag_id")),
    }
