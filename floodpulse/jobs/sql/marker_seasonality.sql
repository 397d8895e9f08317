WITH exposure AS (
    SELECT is_ubs_fluvial,
        nullif(count(*) FILTER (estacao_amazonica = 'Cheia'), 0) AS flood_months,
        nullif(count(*) FILTER (estacao_amazonica = 'Vazante'), 0) AS low_water_months
    FROM $build_monitoring
    GROUP BY is_ubs_fluvial
), quantities AS (
    SELECT proc_id, is_ubs_fluvial, monitoring.estacao_amazonica = 'Cheia' AS in_flood,
        coalesce($number(qt_aprov), 0) AS quantity
    FROM $build_production JOIN $build_monitoring AS monitoring USING (cnes, competencia)
)
SELECT proc_id, is_ubs_fluvial,
    sum(if(in_flood, quantity, 0)) / flood_months AS flood_mean,
    sum(if(in_flood, 0, quantity)) / low_water_months AS low_water_mean,
    100 * (flood_mean - low_water_mean) / nullif(flood_mean, 0) AS drop_percent
FROM quantities JOIN exposure USING (is_ubs_fluvial)
GROUP BY proc_id, is_ubs_fluvial, flood_months, low_water_months
