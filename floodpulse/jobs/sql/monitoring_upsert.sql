WITH newest AS (
    SELECT max(extract_month) AS newest_month
    FROM (SELECT extract_month FROM admissions UNION ALL SELECT extract_month FROM production)
), carriers AS (
    SELECT cnes, competencia, min(extract_month) AS earliest, max(extract_month) AS latest
    FROM (
        SELECT cnes, competencia, extract_month FROM $build_production
        UNION ALL
        SELECT cnes, strftime(dt_inter, '%Y-%m'), extract_month FROM $build_admissions
    )
    GROUP BY ALL
)
SELECT monitoring.*,
    CASE (SELECT newest_month FROM newest)
        WHEN earliest THEN 'inserted'
        WHEN latest THEN 'revised'
        ELSE 'untouched'
    END AS change
FROM $build_monitoring AS monitoring JOIN carriers USING (cnes, competencia)
