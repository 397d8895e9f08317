WITH codes AS (
    SELECT 'admissions' AS source, diag_princ AS code FROM $build_admissions
    UNION ALL
    SELECT 'production', cidpri FROM $build_production
)
SELECT source,
    row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, code)::INTEGER AS place,
    code, count(*) AS records
FROM codes
WHERE code IS NOT NULL
GROUP BY source, code
QUALIFY place <= 5
