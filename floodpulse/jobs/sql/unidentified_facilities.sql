WITH reports AS (
    SELECT cnes, competencia, total_internacoes FROM $monthly_admissions
    UNION ALL BY NAME
    SELECT cnes, competencia, total_producao_ap FROM $monthly_production
), lost AS (
    SELECT cnes, count(DISTINCT competencia) AS months, max(competencia) AS last_month,
        coalesce(sum(total_internacoes), 0)::BIGINT AS total_internacoes,
        coalesce(sum(total_producao_ap), 0) AS total_producao_ap
    FROM reports ANTI JOIN $build_monitoring USING (cnes)
    GROUP BY cnes
)
SELECT cnes,
    CASE
        WHEN no_estabelecimento IS NOT NULL THEN 'no_municipality'
        WHEN codufmun IS NOT NULL THEN 'no_name'
        WHEN cnes IN (SELECT $padded(cnes) FROM facility_registry) THEN 'other_state'
        ELSE 'unregistered'
    END AS reason,
    lost.* EXCLUDE (cnes)
FROM lost LEFT JOIN $build_facilities USING (cnes)
