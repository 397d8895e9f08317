WITH typed AS (
    SELECT * REPLACE ($stripped(proc_id) AS proc_id, upper($code(cidpri)) AS cidpri),
        coalesce(dt_atend, cmp) AS period,
        CASE WHEN dt_atend IS NULL THEN right($stripped(cmp), 2) ELSE $stripped(dt_atend)[5:6] END
            AS digits
    FROM production
)
SELECT $padded(coduni) AS cnes, ufmun, dt_atend, cmp, proc_id, no_procedimento, cidpri, qt_aprov,
    vl_aprov,
    CASE
        WHEN digits IN ('07', '08', '09', '10', '11') THEN 'Vazante'
        WHEN regexp_full_match(digits, '\d\d') THEN 'Cheia'
        ELSE 'Indeterminado'
    END AS estacao_amazonica,
    $period_month(period) AS competencia,
    extract_uf, extract_month
FROM typed LEFT JOIN $procedure_dictionary USING (proc_id)
WHERE $is_marker(proc_id)
