WITH entries (table_name, key_value, entry) AS (
    SELECT 'facility_registry', $padded(cnes), codufmun FROM facility_registry
    UNION ALL
    SELECT 'facility_names', $padded(cnes), fantasia FROM facility_names
    UNION ALL
    SELECT 'municipalities', $code(co_municip), ds_nome FROM municipalities
    UNION ALL
    SELECT 'diagnosis_lines', upper($code(raw_line[1:4])), raw_line[5:104] FROM diagnosis_lines
    UNION ALL
    SELECT 'procedure_lines', $code(raw_line[1:10]), raw_line[11:260] FROM procedure_lines
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT $code(entry)) AS distinct_values
FROM entries
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
