"""Streaming jobs for a scoring run: current alerts, hourly health metrics and prompt timeouts."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from floodpulse import labels
from floodpulse.operators.shaping import drop_null_rows, segment, union_extracts
from floodpulse.plans import alerts, scoring
from floodpulse.plans.replies import DIRECT, RAW, RECOVERED, parse_replies
from floodpulse.schemas import META
from floodpulse.sources.versioned import AppendTable, UpsertTable
from floodpulse.streaming.base import StreamJob

_DAY_SECONDS = 86_400


def _day_partition(timestamp_col: str) -> Column:
    """Return the ``day`` partition column: days since the epoch, or 0 for a null timestamp."""
    return coalesce(floor(unix_seconds(timestamp_col) / _DAY_SECONDS), lit(0)).alias(
        "day"
    )


def _event_time_columns(timestamp_col: str) -> tuple[Column, Column]:
    return unix_micros(timestamp_col).alias("micros"), _day_partition(timestamp_col)


class CurrentAlertStream(StreamJob):
    """Maintains the latest alert for each facility and quarantines unparseable replies."""

    @cached_property
    def _alerts(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/alerts", ["cnes"])

    @cached_property
    def _unparsed(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/unparsed", "day")

    def start(self, replies: DataFrame) -> tuple[StreamingQuery, StreamingQuery]:
        """Start one query for the alerts and one for the unparsed replies."""
        parsed = parse_replies(replies)
        unparsed = segment(parsed, parse_status=RAW).select(
            "reply_id",
            "prompt_id",
            "replied_at",
            *META.names,
            "response_raw",
            _day_partition("replied_at"),
        )
        return (
            self._for_each_batch(
                alerts.current_alerts(parsed), "alerts", self._alerts.commit
            ),
            self._for_each_batch(unparsed, "unparsed", self._unparsed.commit),
        )

    def read(self) -> DataFrame:
        """Return one alert per facility."""
        return self._alerts.read()

    def unparsed(self) -> DataFrame:
        """Return the quarantined replies with their raw text."""
        return self._unparsed.read().drop("day")


class ReplyHealthStream(StreamJob):
    """Counts replies in hourly tumbling windows, including parse status and high-alert counts."""

    @cached_property
    def _hours(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/hours", ["hour_start"])

    def start(self, replies: DataFrame) -> StreamingQuery:
        """Start counting a stream of stored replies by the hour of ``replied_at``."""
        status_counts = (
            count_if(col("parse_status") == status).alias(f"{status}_replies")
            for status in (DIRECT, RECOVERED, RAW)
        )
        hourly_counts = (
            parse_replies(replies)
            .groupBy(window("replied_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                count("*").alias("replies"),
                *status_counts,
                count_if(col("nivel_alerta") == labels.HIGH_ALERT).alias("high_alerts"),
            )
        )
        return self._for_each_batch(hourly_counts, "hours", self._hours.commit)

    def read(self) -> DataFrame:
        """Return the hourly counts for all replies processed so far."""
        return self._hours.read()


class TurnaroundStream(StreamJob):
    """Matches queued prompts with their replies, regardless of arrival order.

    A stream-stream outer join would need a watermark and would pair each prompt with every reply
    sharing its id. Instead, both streams are appended to an event log partitioned by day. Each batch
    rematches only the prompt lines it could affect: those that share an id with the batch and were
    queued within its event-time range or the preceding hour.
    """

    patience_micros = 60 * scoring.MINUTE_MICROS

    @cached_property
    def _events(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/events", "day")

    @cached_property
    def _outcomes(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/outcomes", ["line_no"], "day")

    def start(self, prompt_lines: DataFrame, replies: DataFrame) -> StreamingQuery:
        """Start matching a stream of prompt lines with a stream of stored replies."""
        prompt_events = scoring.filter_runnable(
            scoring.parse_prompt_lines(prompt_lines)
        ).select("id", *_event_time_columns("queued_at"), "line_no", "raw_line")
        reply_events = drop_null_rows(replies, ["prompt_id"]).select(
            col("prompt_id").alias("id"), *_event_time_columns("replied_at"), "reply_id"
        )
        return self._for_each_batch(
            union_extracts([prompt_events, reply_events]), "events", self._match
        )

    def _match(self, events: DataFrame, version: int) -> None:
        new_events = self._events.commit(events, version)
        min_time, max_time = (
            new_events.agg(F.min("micros"), F.max("micros")).fillna(0).first()
        )
        event_time = col("micros")
        timeout = self.patience_micros
        day_micros = _DAY_SECONDS * 1_000_000
        days = range(
            (min_time - timeout) // day_micros, (max_time + timeout) // day_micros + 1
        )
        matching_events = self._events.matching(
            new_events.select("id"), version, days
        ).drop("version")
        events_in_range = matching_events.where(
            event_time.between(min_time - timeout, max_time + timeout)
        )
        lines = events_in_range.where(event_time <= max_time).unionByName(
            new_events.where(isnull("id"))
        )
        outcomes = scoring.match_requests_to_replies(
            drop_null_rows(lines, ["line_no"]).select("line_no", "id", "micros", "day"),
            drop_null_rows(events_in_range, ["reply_id"]),
            timeout,
        )
        self._outcomes.commit(outcomes, version)

    def read(self) -> DataFrame:
        """Return each runnable line's first on-time reply. Lines with none yet are marked timed out."""
        return self._outcomes.read().drop("day")

    def overdue_lines(self, now: datetime) -> DataFrame:
        """Return ``line_no`` and ``raw_line`` of unanswered lines past their timeout at ``now``."""
        elapsed_micros = unix_micros(lit(now)) - col("micros")
        unanswered = self._outcomes.read().where("timed_out").select("day", "line_no")
        lines = self._events.matching(unanswered, self._outcomes.last_version())
        return lines.where(elapsed_micros > self.patience_micros).select(
            "line_no", "raw_line"
        )
