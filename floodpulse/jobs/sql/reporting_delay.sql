WITH arrivals AS (
    SELECT 'production' AS source, competencia, extract_month FROM $build_production
    UNION ALL
    SELECT 'admissions', strftime(dt_inter, '%Y-%m'), extract_month FROM $build_admissions
), delays AS (
    SELECT source, competencia,
        date_diff('month', $first_day(competencia), extract_month)::INTEGER AS delay_months,
        cume_dist() OVER (PARTITION BY source, competencia ORDER BY delay_months)
            AS cumulative_share
    FROM arrivals
    WHERE competencia IS NOT NULL
)
SELECT source, competencia, delay_months, count(*) AS records, cumulative_share
FROM delays
GROUP BY ALL
