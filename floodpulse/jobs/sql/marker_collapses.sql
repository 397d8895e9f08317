WITH volumes AS (
    SELECT codufmun, proc_id, $first_day(competencia) AS start, sum($number(qt_aprov)) AS quantity
    FROM $build_production JOIN $build_facilities USING (cnes)
    WHERE competencia IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT codufmun, proc_id,
        unnest(generate_series(opened, (SELECT max(start) FROM volumes), INTERVAL 1 MONTH))::DATE
            AS start
    FROM (SELECT codufmun, proc_id, min(start) AS opened FROM volumes GROUP BY ALL)
), compared AS (
    SELECT codufmun, proc_id, strftime(start, '%Y-%m') AS competencia,
        coalesce(quantity, 0) AS volume,
        sum(quantity) OVER (
            PARTITION BY codufmun, proc_id ORDER BY start ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
        ) / 2 AS baseline
    FROM calendar LEFT JOIN volumes USING (codufmun, proc_id, start)
)
SELECT *, 100 * (baseline - volume) / baseline AS drop_percent, volume = 0 AS is_halt
FROM compared
WHERE baseline > 50 AND volume < baseline / 2
