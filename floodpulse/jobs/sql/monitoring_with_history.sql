SELECT *,
    coalesce(
        list(struct_pack(
            competencia, estacao_amazonica, total_internacoes, total_producao_ap,
            diagnostico_predominante, procedimento_ap_predominante, sinais_fracos
        )) OVER past,
        []
    ) AS history,
    avg(total_producao_ap) OVER past AS mean_production,
    avg(total_internacoes) OVER past AS mean_admissions
FROM $build_monitoring
WINDOW past AS (PARTITION BY cnes ORDER BY competencia ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
