"""Geographic analyses: municipality rollups, patient flows, and referral facilities and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    try_divide,
    when,
)

from floodpulse import labels
from floodpulse.functions.aggregates import sum_where
from floodpulse.functions.rules import is_pressured
from floodpulse.functions.text import parse_number
from floodpulse.operators.counting import share_of_group
from floodpulse.operators.graph import find_connected_components
from floodpulse.operators.joins import attach
from floodpulse.operators.nearest import join_nearest_site
from floodpulse.operators.panel import timeline_window
from floodpulse.operators.shaping import drop_null_rows, segment
from floodpulse.storage import materialize


def territory_rollup(monitoring: DataFrame) -> DataFrame:
    """Aggregate the monitoring table by municipality and month, with ``ALL`` subtotals for both."""

    def fill_subtotal_label(name: str) -> Column:
        return coalesce(name, lit(labels.ALL))

    has_beds = col("capacidade_real_sus") > 0
    totals = monitoring.cube("codufmun", "competencia").agg(
        count_distinct("cnes").alias("facilities"),
        count("*").alias("facility_months"),
        F.sum("total_internacoes").alias("total_internacoes"),
        F.sum("internacoes_hidricas").alias("internacoes_hidricas"),
        F.sum("total_producao_ap").alias("total_producao_ap"),
        count_if(is_pressured("status_pressao")).alias("pressured_months"),
        try_divide(
            sum_where(has_beds, "total_internacoes"),
            sum_where(has_beds, "capacidade_real_sus"),
        ).alias("admissions_per_bed"),
    )
    return totals.withColumns(
        {name: fill_subtotal_label(name) for name in ("codufmun", "competencia")}
    )


def patient_flows(admissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate admissions by municipality of residence, municipality of admission and season."""
    by_facility = admissions.groupBy("cnes", "munic_res", "estacao_amazonica").agg(
        count("*").alias("records"), F.sum("tempo_permanencia").alias("stay_days")
    )
    flows = (
        by_facility.join(facilities.select("cnes", "codufmun"), "cnes")
        .groupBy("munic_res", "codufmun", "estacao_amazonica")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("stay_days") / F.sum("records")).alias("mean_stay"),
        )
    )
    return flows.withColumns(
        {
            "is_local": col("munic_res") == col("codufmun"),
            "share": share_of_group("records", ["munic_res", "estacao_amazonica"]),
        }
    )


def nearest_referral_facility(facilities: DataFrame) -> DataFrame:
    """Find each river unit's nearest land facility with public beds, with no distance limit."""

    def parse_coordinate(name: str, max_degrees: int) -> Column:
        return when(F.abs(parse_number(name)) <= max_degrees, parse_number(name)).alias(
            name
        )

    has_beds = col("capacidade_real_sus") > 0
    locations = materialize(
        facilities.where(col("is_ubs_fluvial") | has_beds).select(
            "cnes",
            "is_ubs_fluvial",
            "capacidade_real_sus",
            parse_coordinate("latitude", 90),
            parse_coordinate("longitude", 180),
        )
    )
    matched = join_nearest_site(
        segment(locations, is_ubs_fluvial=True),
        segment(locations, is_ubs_fluvial=False),
        "cnes",
    )
    return matched.select(
        "cnes",
        col("site.cnes").alias("referral_cnes"),
        col("site.capacidade_real_sus").alias("referral_capacity"),
        "distance_km",
    )


def referral_regions(
    admissions: DataFrame, min_records: int = 5, min_share: float = 0.1
) -> DataFrame:
    """Group facilities and municipalities into connected components of the patient flow graph.

    A facility is linked to each municipality that accounts for at least ``min_records`` and
    ``min_share`` of the facility's admissions. Facilities only serve to connect their few
    municipalities, so components are computed on municipality nodes alone.
    """
    flows = drop_null_rows(admissions, ["cnes"]).groupBy("cnes", "munic_res").count()
    edges = materialize(
        flows.withColumn("share", share_of_group("count", ["cnes"]))
        .where((col("count") >= min_records) & (col("share") >= min_share))
        .select(
            "cnes",
            col("munic_res").alias("node"),
            first("munic_res")
            .over(timeline_window("cnes", "munic_res"))
            .alias("anchor"),
        )
    )
    region_edges = attach(
        edges, find_connected_components(edges, "node", "anchor"), ["node"]
    ).withColumn("region_code", coalesce("root", "node"))
    is_facility_anchor = col("node") == col("anchor")
    region_sizes = region_edges.groupBy("region_code").agg(
        count_if(is_facility_anchor).alias("region_facilities"),
        count_distinct("node").alias("region_municipalities"),
    )
    return attach(
        region_edges.where(is_facility_anchor), region_sizes, ["region_code"]
    ).select("cnes", *region_sizes.columns)
