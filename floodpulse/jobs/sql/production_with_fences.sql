SELECT cnes, competencia, estacao_amazonica, total_producao_ap,
    quantile_cont(total_producao_ap, 0.25) OVER season AS q1,
    quantile_cont(total_producao_ap, 0.5) OVER season AS q2,
    quantile_cont(total_producao_ap, 0.75) OVER season AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence
FROM $build_monitoring
WINDOW season AS (PARTITION BY estacao_amazonica)
