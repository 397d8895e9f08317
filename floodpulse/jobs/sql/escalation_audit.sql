WITH levels AS (
    SELECT reply_id, $padded(cnes) AS cnes, competence, nivel_alerta FROM $parse_replies
), findings AS (
    SELECT cnes, competencia AS competence,
        abrupt_drop OR coalesce(production_peak_month, admission_peak_month) IS NOT NULL
            AS has_finding
    FROM $peak_and_drop_figures
)
SELECT *,
    CASE
        WHEN has_finding IS NULL THEN 'unmatched'
        WHEN NOT has_finding THEN 'not_required'
        WHEN nivel_alerta IN ('Médio', 'Alto') THEN 'escalated'
        WHEN nivel_alerta = 'Baixo' THEN 'not_escalated'
        ELSE 'no_level'
    END AS verdict
FROM levels LEFT JOIN findings USING (cnes, competence)
