WITH periods AS (
    SELECT *, coalesce(dt_atend, cmp) AS period, $stripped(proc_id) AS marker FROM production
), fact_rows AS (
    SELECT 'admissions' AS source, $padded(cnes) AS cnes,
        if($stripped(munic_res) LIKE '13%', NULL, 'other_state') AS out_of_scope,
        $day(dt_inter) IS NULL AS lacks_month, (n_aih IS NOT NULL)::DOUBLE AS volume
    FROM admissions
    UNION ALL
    SELECT 'production', $padded(coduni), if($is_marker(marker), NULL, 'not_marker'),
        $period_month(period) IS NULL, coalesce($number(qt_aprov), 0)
    FROM periods
)
SELECT source,
    CASE
        WHEN out_of_scope IS NOT NULL THEN out_of_scope
        WHEN lacks_month THEN 'no_month'
        WHEN cnes IS NULL THEN 'no_facility_id'
        WHEN codufmun IS NULL THEN 'unknown_facility'
        WHEN no_estabelecimento IS NULL OR no_municipio IS NULL THEN 'unnamed'
        ELSE 'kept'
    END AS fate,
    count(*) AS records, sum(volume) AS volume
FROM fact_rows
LEFT JOIN $build_facilities USING (cnes)
LEFT JOIN $municipality_names USING (codufmun)
GROUP BY ALL
