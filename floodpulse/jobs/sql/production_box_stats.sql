SELECT estacao_amazonica, count(*) AS facility_months, q1, q2, q3,
    min(total_producao_ap) FILTER (total_producao_ap >= low_fence) AS whisker_low,
    max(total_producao_ap) FILTER (total_producao_ap <= high_fence) AS whisker_high,
    count(*) FILTER (total_producao_ap < low_fence) AS low_outliers,
    count(*) FILTER (total_producao_ap > high_fence) AS high_outliers
FROM $production_with_fences
GROUP BY ALL
