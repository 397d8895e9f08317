WITH reported AS (
    SELECT cnes, $first_day(competencia) AS start, total_producao_ap, is_ubs_fluvial
    FROM $build_monitoring
), calendar AS (
    SELECT cnes, last_report,
        unnest(generate_series(
            first_report, (SELECT max(start) FROM reported), INTERVAL 1 MONTH
        ))::DATE AS due
    FROM (
        SELECT cnes, min(start) AS first_report, max(start) AS last_report
        FROM reported
        GROUP BY cnes
    )
)
SELECT calendar.cnes,
    strftime(min(due), '%Y-%m') AS first_month,
    strftime(max(due), '%Y-%m') AS last_month,
    count(*)::INTEGER AS months,
    count(*) FILTER ($season(due) = 'Vazante')::INTEGER AS low_water_months,
    total_producao_ap AS production_before,
    start < last_report AS has_resumed,
    is_ubs_fluvial
FROM calendar ASOF JOIN reported ON calendar.cnes = reported.cnes AND due >= start
WHERE due > start
GROUP BY calendar.cnes, start, last_report, total_producao_ap, is_ubs_fluvial
