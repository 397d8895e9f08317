SELECT cnes, competencia, estacao_amazonica, source, extract_uf, extract_month,
    NULL::BIGINT AS revision,
    count(n_aih) AS total_internacoes,
    coalesce(sum(quantity), 0) AS total_producao_ap
FROM (
    SELECT cnes, competencia, 'production' AS source, extract_uf, extract_month,
        NULL AS n_aih, $number(qt_aprov) AS quantity
    FROM $marker_records
    UNION ALL
    SELECT cnes, strftime(dt_inter, '%Y-%m'), 'admissions', extract_uf, extract_month, n_aih, NULL
    FROM $build_admissions
)
JOIN $build_monitoring USING (cnes, competencia)
GROUP BY cnes, competencia, estacao_amazonica, source, extract_uf, extract_month
