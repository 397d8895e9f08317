"""Alerts for watchlist diseases, raised as soon as the first admission arrives."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from floodpulse.functions.dates import month_of_date
from floodpulse.operators.shaping import drop_null_rows, segment
from floodpulse.plans.facts import clean_admissions
from floodpulse.plans.hospitals import filter_watchlist_admissions
from floodpulse.sources.versioned import INSERTED, AppendTable, UpsertTable
from floodpulse.streaming.base import StreamJob

_ALERT_KEY = ("cnes", "competencia", "prefix")
_FIRST_SEEN_COLUMNS = ("first_admission", "first_extract")


def _aggregate_alerts(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum cases and keep the earliest dates per alert, using map-side partial aggregation."""
    return df.groupBy(*_ALERT_KEY, "disease", *extra_keys).agg(
        F.sum("cases").alias("cases"),
        *(F.min(name).alias(name) for name in _FIRST_SEEN_COLUMNS),
    )


class WatchlistAlertStream(StreamJob):
    """Maintains one alert per facility, month and disease, and announces each exactly once."""

    @cached_property
    def _alerts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", _ALERT_KEY, "competencia"
        )

    @cached_property
    def _sightings(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/sightings", "competencia")

    @cached_property
    def _announcements(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/announcements", "competencia")

    def start(self, raw_admissions: DataFrame) -> StreamingQuery:
        """Start counting cases in a stream of raw admissions."""
        admissions = drop_null_rows(
            clean_admissions(raw_admissions, self.settings), ["cnes"]
        )
        records = filter_watchlist_admissions(admissions, self.settings).select(
            "cnes",
            month_of_date("dt_inter").alias("competencia"),
            "prefix",
            "disease",
            "n_aih",
            lit(1).alias("cases"),
            col("dt_inter").alias("first_admission"),
            col("extract_month").alias("first_extract"),
        )
        return self._for_each_batch(records, "alerts", self._store)

    def _store(self, records: DataFrame, version: int) -> None:
        batch_counts = self._sightings.commit(
            _aggregate_alerts(records, "n_aih"), version
        )
        admission_counts = _aggregate_alerts(
            self._sightings.matching(batch_counts.select(*_ALERT_KEY), version), "n_aih"
        )
        # Deduplicate by admission number. Records without one each count as a separate case.
        cases = when(isnull("n_aih"), col("cases")).otherwise(1)
        updated_alerts = _aggregate_alerts(admission_counts.withColumn("cases", cases))
        alert_changes = self._alerts.with_change(
            self._alerts.commit(updated_alerts, version), version
        )
        self._announcements.commit(
            segment(alert_changes, change=INSERTED).drop("change"), version
        )

    def read(self) -> DataFrame:
        """Return every alert with its current case count and first-seen dates."""
        return self._alerts.read()

    def announcements(self) -> DataFrame:
        """Return each alert as first announced, with that batch's ID in ``version``."""
        return self._announcements.log()
