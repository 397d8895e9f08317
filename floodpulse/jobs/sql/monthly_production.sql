WITH by_name AS (
    SELECT cnes, competencia, $first_day(competencia) AS start, no_procedimento,
        count(*) AS records, coalesce(sum($number(qt_aprov)), 0) AS quantity
    FROM $build_production
    WHERE cnes IS NOT NULL AND competencia IS NOT NULL
    GROUP BY ALL
)
SELECT cnes, competencia, $season(start) AS estacao_amazonica,
    sum(quantity) AS total_producao_ap,
    coalesce(any_value(no_procedimento ORDER BY records DESC, no_procedimento), 'N/A')
        AS procedimento_ap_predominante
FROM by_name
GROUP BY ALL
