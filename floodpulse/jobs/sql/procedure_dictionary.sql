SELECT $code(raw_line[1:10]) AS proc_id, $code(raw_line[11:260]) AS no_procedimento
FROM procedure_lines
WHERE $is_marker(proc_id)
QUALIFY row_number() OVER (PARTITION BY proc_id ORDER BY line_no DESC) = 1
