SELECT cnes, competencia, no_municipio, total_producao_ap,
    CASE
        WHEN min(total_producao_ap) OVER town = max(total_producao_ap) OVER town THEN 0
        ELSE (total_producao_ap - avg(total_producao_ap) OVER town)
            / stddev_samp(total_producao_ap) OVER town
    END AS z_prod,
    round(z_prod, 9) < -1.5 AS is_low
FROM $build_monitoring
WINDOW town AS (PARTITION BY no_municipio)
