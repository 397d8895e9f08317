SELECT diag_princ, count(*) AS records, count(DISTINCT cnes) AS facilities,
    min(dt_inter) AS first_seen, max(dt_inter) AS last_seen, diag_princ LIKE 'A0%' AS is_waterborne
FROM $build_admissions
WHERE diag_princ IS NOT NULL
    AND diag_princ NOT IN (SELECT diag_princ FROM $diagnosis_dictionary WHERE desc_diag IS NOT NULL)
GROUP BY diag_princ
