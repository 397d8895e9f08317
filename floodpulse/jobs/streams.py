"""Streaming jobs that process new files incrementally, intended to run on a schedule.

Each reads the new Parquet files in ``<settings.inbox_dir>/<table>/``, updates its stored table and
returns it. Lookups come from ``data_dir``. To run a stream continuously instead, start its class in
:mod:`floodpulse.streaming` with another trigger.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from floodpulse.session import using_options
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.streaming.base import await_all
from floodpulse.streaming.monitoring import MonitoringStream
from floodpulse.streaming.production import DropAlertStream, ProductionFactStream
from floodpulse.streaming.replies import (
    CurrentAlertStream,
    ReplyHealthStream,
    TurnaroundStream,
)
from floodpulse.streaming.watchlist import WatchlistAlertStream
from floodpulse.workspace import Workspace

# Each task writes few extract months, so one open writer per month avoids a sort. The file sink
# reads this setting from the caller's session on every batch, not from the stream's cloned session.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def stream_production_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean incoming outpatient records and append them to the fact table exactly once."""
    workspace = Workspace(spark, data_dir, settings)
    stream = ProductionFactStream(
        spark, workspace.path("live/production_fact"), settings
    )
    with using_options(spark, _CONCURRENT_WRITER_CONF):
        await_all(
            stream.start(workspace.arriving("production"), workspace.procedures())
        )
    return stream.read()


def stream_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the monitoring table from incoming admission and production records."""
    workspace = Workspace(spark, data_dir, settings)
    stream = MonitoringStream(spark, workspace.path("live/monitoring"), settings)
    admissions = workspace.arriving("admissions")
    production = workspace.arriving("production")
    await_all(stream.start(admissions, production, workspace.lookups()))
    return stream.read()


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one alert per facility, month and watchlist disease, on the first admission."""
    workspace = Workspace(spark, data_dir, settings)
    stream = WatchlistAlertStream(
        spark, workspace.path("live/watchlist_alerts"), settings
    )
    await_all(stream.start(workspace.arriving("admissions")))
    return stream.read()


def stream_drop_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain alerts for abrupt production drops, retracting those invalidated by late data."""
    workspace = Workspace(spark, data_dir, settings)
    stream = DropAlertStream(spark, workspace.path("live/drop_alerts"), settings)
    await_all(stream.start(workspace.arriving("production")))
    return stream.read()


def stream_current_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest model alert for each facility as replies arrive."""
    workspace = Workspace(spark, data_dir, settings)
    stream = CurrentAlertStream(spark, workspace.path("live/current_alerts"), settings)
    await_all(*stream.start(workspace.arriving("model_replies")))
    return stream.read()


def stream_reply_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track hourly metrics for a scoring run: replies received, parse outcomes and high alerts."""
    workspace = Workspace(spark, data_dir, settings)
    stream = ReplyHealthStream(spark, workspace.path("live/reply_health"), settings)
    await_all(stream.start(workspace.arriving("model_replies")))
    return stream.read()


def stream_prompt_turnaround(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match queued prompts to incoming replies and report those unanswered after an hour.

    Overdue prompt lines are written to ``set_aside/prompts_to_retry`` so they can be requeued.
    """
    workspace = Workspace(spark, data_dir, settings)
    stream = TurnaroundStream(spark, workspace.path("live/prompt_turnaround"), settings)
    await_all(
        stream.start(
            workspace.arriving("prompt_lines"), workspace.arriving("model_replies")
        )
    )
    overdue = stream.overdue_lines(datetime.now(UTC)).select("raw_line")
    overdue.write.mode("overwrite").text(workspace.path("set_aside/prompts_to_retry"))
    return stream.read()
