WITH facility_months AS (
    SELECT coduf, cnes, competencia, estacao_amazonica FROM $admission_months_by_state
    UNION
    SELECT coduf, cnes, competencia, estacao_amazonica
    FROM $monthly_production JOIN $facilities_by_state USING (cnes)
), joined AS (
    SELECT *,
        CASE
            WHEN capacidade_real_sus > 0 THEN coalesce(total_internacoes, 0) / capacidade_real_sus
            ELSE 0
        END AS rate
    FROM facility_months
    JOIN $facilities_by_state USING (coduf, cnes)
    JOIN $municipality_names USING (codufmun)
    LEFT JOIN $admission_months_by_state USING (coduf, cnes, competencia, estacao_amazonica)
    LEFT JOIN $monthly_production USING (cnes, competencia, estacao_amazonica)
    WHERE no_estabelecimento IS NOT NULL
)
SELECT coduf, competencia, estacao_amazonica, no_municipio, no_estabelecimento,
    coalesce(total_internacoes, 0) AS total_internacoes,
    coalesce(diagnostico_predominante, 'N/A') AS diagnostico_predominante,
    coalesce(sinais_fracos, 'Estável') AS sinais_fracos,
    coalesce(internacoes_hidricas, 0) AS internacoes_hidricas,
    coalesce(doenca_hidrica_predominante, 'None') AS doenca_hidrica_predominante,
    coalesce(total_producao_ap, 0) AS total_producao_ap,
    coalesce(procedimento_ap_predominante, 'N/A') AS procedimento_ap_predominante,
    CASE
        WHEN rate > 1.5 THEN 'Critical'
        WHEN rate > 0.8 THEN 'High'
        WHEN total_producao_ap > 0 THEN 'Normal'
        ELSE 'Indetermined'
    END AS status_pressao,
    is_ubs_fluvial, capacidade_real_sus, cnes, permanencia_media, codufmun, tp_unid, tpgestao,
    cod_cep, latitude, longitude, qt_exist, qt_sus, rate AS taxa_ocupacao_estimada
FROM joined
