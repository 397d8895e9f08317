WITH quarters AS (
    SELECT own.cnes, own.competencia, own.total_producao_ap,
        count(past.cnes)::INTEGER AS history_rows, avg(past.total_producao_ap) AS mean_90_days
    FROM $build_monitoring AS own
    LEFT JOIN $build_monitoring AS past ON past.cnes = own.cnes
        AND date_diff('month', $first_day(past.competencia), $first_day(own.competencia))
            BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT cnes, competencia, history_rows, mean_90_days,
    coalesce(mean_90_days > 50 AND total_producao_ap < mean_90_days / 2, false) AS drop_90_days,
    abrupt_drop
FROM quarters JOIN $peak_and_drop_figures USING (cnes, competencia)
