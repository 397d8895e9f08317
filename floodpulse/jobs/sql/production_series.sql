SELECT competencia, estacao_amazonica, sum(total_producao_ap) AS total_producao_ap,
    $first_day(competencia) AS month_start,
    month_start - 15 AS band_start,
    month_start + 15 AS band_end
FROM $build_monitoring
GROUP BY competencia, estacao_amazonica
