WITH pressured AS (
    SELECT *,
        row_number() OVER (PARTITION BY cnes ORDER BY competencia)::INTEGER AS nth,
        $first_day(competencia) - to_months(nth) AS spell
    FROM $build_monitoring
    WHERE status_pressao IN ('High', 'Critical')
)
SELECT cnes, min(competencia) AS first_month, max(competencia) AS last_month,
    count(*)::INTEGER AS months,
    count(*) FILTER (status_pressao = 'Critical')::INTEGER AS critical_months,
    sum(total_internacoes)::BIGINT AS total_internacoes,
    max(taxa_ocupacao_estimada) AS peak_rate,
    last_month = (SELECT max(competencia) FROM $build_monitoring) AS is_ongoing
FROM pressured
GROUP BY cnes, spell
