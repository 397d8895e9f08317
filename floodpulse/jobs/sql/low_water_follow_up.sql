WITH visits AS (
    SELECT $code(ufmun) AS town, cns_pac, coalesce(dt_atend, cmp) AS period,
        $period_month(period) AS competencia, competencia[1:4]::INTEGER AS year
    FROM production
    WHERE $stripped(proc_id) IN ('0301100039', '0214010015') AND cns_pac IS NOT NULL
), followed AS (
    SELECT cns_pac, year, town
    FROM visits
    WHERE competencia[6:7] < '07' AND town IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cns_pac, year ORDER BY competencia DESC, town DESC) = 1
), returned AS (
    SELECT DISTINCT cns_pac, year FROM visits WHERE competencia[6:7] BETWEEN '07' AND '11'
), observed AS (
    SELECT year(extract_month) AS year, count(DISTINCT month(extract_month)) AS months
    FROM production
    WHERE month(extract_month) BETWEEN 7 AND 11
    GROUP BY 1
)
SELECT town AS ufmun, cohort.year, count(*) AS patients,
    count(returned.cns_pac) AS seen_in_low_water,
    coalesce(min(months), 0)::INTEGER AS months_observed,
    CASE WHEN months_observed = 5 THEN 1 - seen_in_low_water / patients END AS lost_share
FROM followed AS cohort LEFT JOIN returned USING (cns_pac, year) LEFT JOIN observed USING (year)
GROUP BY town, cohort.year
