SELECT extract_group, month(extract_month)::INTEGER AS month_no,
    count(*) AS records, count(DISTINCT facility) AS raw_facility_ids
FROM (
    SELECT 'RD' AS extract_group, cnes AS facility, extract_uf, extract_month FROM admissions
    UNION ALL
    SELECT 'BI', coduni, extract_uf, extract_month FROM production
)
WHERE extract_uf = 'AM' AND year(extract_month) = 2025
GROUP BY ALL
