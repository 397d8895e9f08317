WITH counted AS (
    SELECT munic_res, date_trunc('month', dt_inter)::DATE AS start,
        (SELECT min(extract_month) FROM $build_admissions) AS covered_from,
        count(*) FILTER (diag_princ LIKE 'A0%') AS cases
    FROM $build_admissions
    GROUP BY munic_res, start
), compared AS (
    SELECT own.munic_res, strftime(own.start, '%Y-%m') AS competencia, own.cases,
        count(*)::INTEGER AS history_years, avg(coalesce(past.cases, 0)) AS expected_cases
    FROM (SELECT *, start - to_years(unnest([1, 2, 3, 4, 5])) AS earlier FROM counted) AS own
    LEFT JOIN counted AS past ON past.munic_res = own.munic_res AND past.start = own.earlier
    WHERE own.earlier >= own.covered_from
    GROUP BY ALL
)
SELECT * FROM compared WHERE cases >= 5 AND cases > expected_cases + 3 * sqrt(expected_cases)
