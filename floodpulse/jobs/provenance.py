"""Lineage jobs that trace the stored monitoring table back to its source extracts.

Each job first runs an incremental merge that reads only new or modified raw files. Once merged, a
corrected extract is attributed to the month of the extract it replaced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floodpulse.errors import InputError
from floodpulse.plans import provenance
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize
from floodpulse.workspace import Workspace


def monitoring_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each extract's contribution per facility-month, to trace suspect values to their source.

    The rows for a facility-month sum to its volumes. ``revision`` is null unless a corrected
    delivery has replaced the extract.
    """
    store, _ = Workspace(spark, data_dir, settings).merge_deliveries()
    return provenance.build_lineage(store.extract_tallies(), store.table.read())


def monitoring_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how late-arriving records changed facility-months after their first release.

    Returns facility-months with records in more than one extract month. ``reclassified`` flags
    rows whose current pressure class differs from the one planners saw in the first release.
    """
    store, lookups = Workspace(spark, data_dir, settings).merge_deliveries()
    tallies = store.extract_tallies()
    is_revised = col("first_extract") < col("last_extract")
    spans = materialize(provenance.compute_delivery_spans(tallies).where(is_revised))
    first_release = store.rows_of(
        provenance.filter_first_release_tallies(tallies, spans), lookups
    )
    return provenance.compare_with_first_release(
        spans, first_release, store.table.read()
    )


def monitoring_as_known(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    known_in: str | None = None,
) -> DataFrame:
    """Return the monitoring table as of an extract month, for backtesting without look-ahead bias.

    ``known_in`` is the inclusive cutoff, as ``YYYY-MM``; by default only the latest extract month
    is excluded. Uses the current dimensions and dictionaries, and does not roll back the store.
    """
    try:
        cutoff = known_in and datetime.strptime(known_in, "%Y-%m").date()
    except ValueError:
        raise InputError(f"known_in is a month as YYYY-MM, not {known_in!r}") from None
    store, lookups = Workspace(spark, data_dir, settings).merge_deliveries()
    month = col("extract_month")
    in_range = (
        month <= cutoff
        if cutoff
        else month < store.extracts().agg(F.max(month)).first()[0]
    )
    return store.rows_of(store.extract_tallies().where(in_range), lookups)
