WITH weekly AS (
    SELECT munic_res, prefix, date_trunc('week', dt_inter)::DATE AS week_start, disease,
        count(*) AS cases, count(DISTINCT cnes) AS facilities
    FROM $build_admissions JOIN $watchlist ON prefix = diag_princ[1:3]
    GROUP BY ALL
)
SELECT *,
    ((week_start - lag(week_start) OVER (PARTITION BY munic_res, prefix ORDER BY week_start)) // 7)
        ::INTEGER AS weeks_since_previous
FROM weekly
