SELECT column_name, label, count(*) AS facility_months
FROM $build_monitoring
UNPIVOT (label FOR column_name IN (estacao_amazonica, status_pressao, sinais_fracos))
GROUP BY ALL
