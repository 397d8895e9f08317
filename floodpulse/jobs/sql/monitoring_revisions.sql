WITH by_month AS (
    SELECT cnes, competencia, extract_month,
        sum(total_internacoes)::BIGINT AS admitted, sum(total_producao_ap) AS produced
    FROM $monitoring_lineage
    GROUP BY ALL
), first_release AS (
    SELECT cnes, competencia,
        min(extract_month) AS first_extract, max(extract_month) AS last_extract,
        arg_min(admitted, extract_month) AS first_total_internacoes,
        arg_min(produced, extract_month) AS first_total_producao_ap
    FROM by_month
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT cnes, competencia, estacao_amazonica, first_extract, last_extract,
    first_total_internacoes, first_total_producao_ap,
    CASE
        WHEN capacidade_real_sus > 0 AND first_total_internacoes / capacidade_real_sus > 1.5
            THEN 'Critical'
        WHEN capacidade_real_sus > 0 AND first_total_internacoes / capacidade_real_sus > 0.8
            THEN 'High'
        WHEN first_total_producao_ap > 0 THEN 'Normal'
        ELSE 'Indetermined'
    END AS first_status_pressao,
    total_internacoes, total_producao_ap, status_pressao,
    first_status_pressao <> status_pressao AS reclassified
FROM first_release JOIN $build_monitoring USING (cnes, competencia)
