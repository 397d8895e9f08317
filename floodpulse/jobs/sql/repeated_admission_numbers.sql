SELECT n_aih, count(*) AS records, count(DISTINCT (cnes, dt_inter, dt_saida)) AS versions,
    min(extract_month) AS first_extract, max(extract_month) AS last_extract,
    min(dt_inter) AS first_admission, max(dt_saida) AS last_discharge
FROM $build_admissions
WHERE n_aih IS NOT NULL
GROUP BY n_aih
HAVING count(*) > 1
