SELECT avg(total_producao_ap) FILTER (estacao_amazonica = 'Cheia') AS flood_mean,
    avg(total_producao_ap) FILTER (estacao_amazonica = 'Vazante') AS low_water_mean,
    100 * (flood_mean - low_water_mean) / nullif(flood_mean, 0) AS drop_percent
FROM $build_monitoring
WHERE is_ubs_fluvial
