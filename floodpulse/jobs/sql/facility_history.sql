SELECT cnes, competencia,
    [past.competencia FOR past IN history] AS history_months,
    mean_production, mean_admissions,
    CASE
        WHEN len(history) = 0 THEN 'Primeiro registro desta unidade no período de monitoramento.'
        ELSE array_to_string([
            format('- {} ({}): {} adm., Diag: {}, Alerta: {}', past.competencia,
                past.estacao_amazonica, past.total_internacoes, past.diagnostico_predominante,
                past.sinais_fracos)
            FOR past IN history
        ], chr(10))
    END AS history_text
FROM $monitoring_with_history
