SELECT column_name, total_rows - filled AS missing_rows, total_rows,
    (total_rows - filled) / nullif(total_rows, 0) AS missing_share
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM $monitoring_csv_reload)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
