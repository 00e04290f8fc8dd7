"""Registry for looking up jobs and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillroll import plans
from tillroll.plans import (
    audits,
    baskets,
    items,
    loading,
    predictions,
    publishing,
    reports,
    streams,
)
from tillroll.streaming import (
    alerts,
    counters,
    landing,
    matching,
    periods,
    reorder,
    sessions,
)

_JOB_MODULES = (
    loading,
    publishing,
    reports,
    items,
    audits,
    baskets,
    predictions,
    streams,
)
_STREAMING_JOBS = (
    landing.ingest_line_files,
    landing.land_line_feed,
    landing.follow_header_changes,
    landing.keep_header_history,
    counters.count_daily_orders,
    counters.monitor_lateness,
    counters.track_trending_items,
    sessions.track_sessions,
    reorder.signal_reorders,
    matching.join_order_feeds,
    periods.total_period_sales,
    alerts.alert_on_missing_lines,
)
_SQL_DIR = files(plans) / "sql"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``tillroll.plans``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_streaming_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the streaming jobs that take (spark, inbox, out_dir), keyed by name."""
    return {job.__name__: job for job in _STREAMING_JOBS}


def has_sql(job_name: str) -> bool:
    """Return whether a job has reference SQL. Estimates and models have no exact reference."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def with_shared_ctes(query: str) -> str:
    """Wrap a query so it can use the CTEs in ``sql/shared_terms.sql``, such as ``sales``."""
    return f"{(_SQL_DIR / 'shared_terms.sql').read_text()}SELECT * FROM (\n{query}\n)"


def get_job_sql(job_name: str) -> str:
    """Return a job's reference DuckDB query on the input tables, written for clarity, not speed."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text())
