SELECT estacao_amazonica, is_ubs_fluvial,
    count(*) AS facility_months,
    avg(total_producao_ap) AS mean_production,
    stddev_samp(total_producao_ap) AS sd_production,
    mean_production - 1.96 * sd_production / sqrt(facility_months) AS ci_low,
    mean_production + 1.96 * sd_production / sqrt(facility_months) AS ci_high
FROM $build_monitoring
GROUP BY estacao_amazonica, is_ubs_fluvial
