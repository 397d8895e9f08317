SELECT n_aih, min(dt_inter) AS first_day,
    CASE WHEN max(dt_saida) >= min(dt_inter) THEN max(dt_saida) END AS discharge,
    (
        SELECT min(cns_pac)
        FROM admission_patients
        WHERE admission_patients.n_aih = rows.n_aih AND $code(cns_pac) IS NOT NULL
    ) AS patient
FROM $build_admissions AS rows
WHERE n_aih IS NOT NULL
GROUP BY n_aih
