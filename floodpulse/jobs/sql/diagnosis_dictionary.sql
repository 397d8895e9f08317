SELECT upper($code(raw_line[1:4])) AS diag_princ, $code(raw_line[5:104]) AS desc_diag
FROM diagnosis_lines
WHERE diag_princ IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY diag_princ ORDER BY line_no) = 1
