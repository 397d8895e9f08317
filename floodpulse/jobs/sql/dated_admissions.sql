WITH typed AS (
    SELECT n_aih, $padded(cnes) AS cnes, $stripped(munic_res) AS munic_res,
        upper($code(diag_princ)) AS diag_princ, $day(dt_inter) AS dt_inter,
        $day(dt_saida) AS dt_saida, extract_uf, extract_month
    FROM admissions
)
SELECT typed.*,
    coalesce(desc_diag, 'Diagnóstico não identificado') AS desc_diag,
    $season(dt_inter) AS estacao_amazonica,
    greatest(coalesce(dt_saida - dt_inter, 0), 0)::INTEGER AS tempo_permanencia
FROM typed LEFT JOIN $diagnosis_dictionary USING (diag_princ)
WHERE dt_inter IS NOT NULL
