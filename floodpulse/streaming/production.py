"""Streaming jobs for outpatient extracts: the cleaned fact table and abrupt-drop alerts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit
from pyspark.sql.streaming import StreamingQuery

from floodpulse.plans import facts, history, rollups
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.schemas import PRODUCTION_FACT
from floodpulse.sources.versioned import UpsertTable
from floodpulse.storage import materialize
from floodpulse.streaming.base import StreamJob


class ProductionFactStream(StreamJob):
    """Cleans incoming outpatient records and appends them to the fact table exactly once."""

    def start(
        self, raw_production: DataFrame, procedures: DataFrame | None
    ) -> StreamingQuery:
        """Start cleaning and appending a stream of raw records, partitioned by extract month."""
        fact = facts.production_fact(raw_production, procedures, self.settings)
        writer = self._writer(fact, "fact").partitionBy("extract_month")
        return self._start(
            writer.format("parquet").option("path", f"{self.folder}/fact")
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.spark.read.schema(PRODUCTION_FACT).parquet(f"{self.folder}/fact")


class DropAlertStream(StreamJob):
    """Maintains abrupt-drop alerts, retracting those invalidated by late-arriving records."""

    @cached_property
    def _totals(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/totals", FACILITY_MONTH_KEY, "competencia"
        )

    @cached_property
    def _verdicts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/verdicts", FACILITY_MONTH_KEY, "competencia"
        )

    @cached_property
    def _calendars(self) -> UpsertTable:
        """Index of the months in which each facility has a total, used to find adjacent months."""
        return UpsertTable(self.spark, f"{self.folder}/calendars", ["cnes"])

    def start(self, raw_production: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of raw records by facility and month."""
        fact = facts.clean_production(raw_production, self.settings)
        measures = rollups.with_production_measures(fact).select(
            *FACILITY_MONTH_KEY, "proc_id", "records", "quantity"
        )
        return self._for_each_batch(measures, "totals", self._retest)

    def _add_up(self, measures: DataFrame, version: int) -> DataFrame:
        """Add a batch to the stored totals and return the updated rows.

        There is no watermark, so totals never expire. They are kept in files, not executor memory.
        """
        monthly_production = rollups.monthly_production(measures, None, self.settings)
        totals = monthly_production.select(*FACILITY_MONTH_KEY, "total_producao_ap")
        if version:
            batch_totals = materialize(totals)
            previous_totals = self._totals.matching(
                batch_totals.select(*FACILITY_MONTH_KEY), version - 1
            )
            combined = previous_totals.select(*batch_totals.columns).union(batch_totals)
            totals = combined.groupBy(*FACILITY_MONTH_KEY).agg(
                F.sum("total_producao_ap").alias("total_producao_ap")
            )
        return self._totals.commit(totals, version)

    def _retest(self, measures: DataFrame, version: int) -> None:
        """Rerun drop detection for changed months and those whose lookback window includes them."""
        updated_totals = self._add_up(measures, version)
        facility_months = updated_totals.select(*FACILITY_MONTH_KEY)
        if version:
            previous_calendars = self._calendars.matching(
                updated_totals.select("cnes"), version - 1
            )
            facility_months = facility_months.union(
                previous_calendars.select("cnes", explode("months"))
            )
        calendars = facility_months.groupBy("cnes").agg(
            collect_set("competencia").alias("months")
        )

        lookback = self.settings.thresholds.history_rows
        window = history.facility_timeline_window()
        # Force a sort-merge join: the files are so small that Spark would otherwise broadcast
        # millions of facility-months.
        changed_keys = updated_totals.select(
            *FACILITY_MONTH_KEY, lit(True).alias("changed")
        ).hint("merge")
        required_months = materialize(
            self._calendars.commit(calendars, version)
            .select("cnes", explode("months").alias("competencia"))
            .join(changed_keys, list(FACILITY_MONTH_KEY), "left")
            .select(
                *FACILITY_MONTH_KEY,
                F.max("changed")
                .over(window.rowsBetween(-lookback, 0))
                .alias("is_affected"),
                F.max("changed")
                .over(window.rowsBetween(-lookback, lookback))
                .alias("is_needed"),
            )
            .where("is_needed")
        )
        totals = self._totals.matching(
            required_months.select(*FACILITY_MONTH_KEY), version
        )
        flagged_totals = totals.join(
            required_months.hint("merge"), list(FACILITY_MONTH_KEY)
        )
        drop_results = history.with_drops(flagged_totals, self.settings).where(
            "is_affected"
        )
        metric_columns = ("total_producao_ap", "mean_production", "abrupt_drop")
        self._verdicts.commit(
            drop_results.select(*FACILITY_MONTH_KEY, *metric_columns), version
        )

    def read(self) -> DataFrame:
        """Return the facility-months with an abrupt drop, based on all records processed so far."""
        return self._verdicts.read().where("abrupt_drop").drop("abrupt_drop")
