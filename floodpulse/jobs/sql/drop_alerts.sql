SELECT cnes, competencia, total_producao_ap,
    avg(total_producao_ap) OVER (
        PARTITION BY cnes ORDER BY competencia ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
    ) AS mean_production
FROM $monthly_production
QUALIFY mean_production > 50 AND total_producao_ap < mean_production / 2
