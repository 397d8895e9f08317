WITH checks AS (
    SELECT cns_pac, coalesce(dt_atend, cmp) AS period, $period_month(period) AS competencia,
        competencia[1:4]::INTEGER AS year, competencia[6:7]::INTEGER AS month_no
    FROM production
    WHERE $stripped(proc_id) IN ('0301100039', '0214010015') AND $stripped(ufmun) LIKE '13%'
        AND $code(cns_pac) IS NOT NULL
), cohort AS (
    SELECT cns_pac, year, NOT bool_or(month_no BETWEEN 7 AND 11) AS missed_care
    FROM checks
    WHERE make_date(year, 7, 1) >= (SELECT min(extract_month) FROM production)
        AND make_date(year, 7, 1) >= (SELECT min(extract_month) FROM admissions)
        AND make_date(year + 1, 6, 1) <= (SELECT max(extract_month) FROM production)
        AND make_date(year + 1, 6, 1) <= (SELECT max(extract_month) FROM admissions)
    GROUP BY cns_pac, year
    HAVING min(month_no) <= 6
)
SELECT year, missed_care, count(DISTINCT cns_pac) AS patients,
    count(DISTINCT patient) AS admitted_patients, count(n_aih) AS stays,
    admitted_patients / patients AS admission_risk
FROM cohort
LEFT JOIN $patient_stays ON patient = cns_pac
    AND first_day BETWEEN make_date(year, 12, 1) AND make_date(year + 1, 6, 30)
GROUP BY year, missed_care
