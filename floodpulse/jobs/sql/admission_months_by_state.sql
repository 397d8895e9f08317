WITH by_description AS (
    SELECT munic_res[1:2] AS coduf, cnes, strftime(dt_inter, '%Y-%m') AS competencia,
        estacao_amazonica, desc_diag,
        count(*) AS records, count(n_aih) AS numbered, sum(tempo_permanencia) AS stay_days,
        count(*) FILTER (diag_princ LIKE 'A0%') AS waterborne, min(urgency) AS urgency
    FROM $dated_admissions LEFT JOIN $watchlist ON prefix = diag_princ[1:3]
    WHERE cnes IS NOT NULL
    GROUP BY ALL
), by_month AS (
    SELECT coduf, cnes, competencia, estacao_amazonica,
        sum(numbered)::BIGINT AS total_internacoes,
        sum(waterborne)::BIGINT AS internacoes_hidricas,
        sum(stay_days) / sum(records) AS permanencia_media,
        list(desc_diag ORDER BY records DESC, desc_diag) AS ranked,
        list(desc_diag ORDER BY waterborne DESC, desc_diag) FILTER (waterborne > 0) AS ranked_water,
        min(urgency) AS urgency
    FROM by_description
    GROUP BY ALL
)
SELECT by_month.* EXCLUDE (ranked, ranked_water, urgency),
    ranked[1] AS diagnostico_predominante,
    coalesce(ranked_water[1], 'None') AS doenca_hidrica_predominante,
    CASE
        WHEN disease IS NOT NULL THEN 'ALERT: Case(s) of ' || disease
        WHEN ranked[2] <> 'N/A' THEN 'Emergentes: ' || ranked[2]
        ELSE 'Estável'
    END AS sinais_fracos
FROM by_month LEFT JOIN $watchlist USING (urgency)
