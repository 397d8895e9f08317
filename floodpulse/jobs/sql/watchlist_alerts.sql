SELECT cnes, strftime(dt_inter, '%Y-%m') AS competencia, prefix, disease,
    count(DISTINCT n_aih) + count(*) FILTER (n_aih IS NULL) AS cases,
    min(dt_inter) AS first_admission, min(extract_month) AS first_extract
FROM $build_admissions JOIN $watchlist ON prefix = diag_princ[1:3]
WHERE cnes IS NOT NULL
GROUP BY ALL
