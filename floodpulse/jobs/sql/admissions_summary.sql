SELECT estacao_amazonica, count(*) AS records, avg(tempo_permanencia) AS mean_stay
FROM $build_admissions
GROUP BY estacao_amazonica
UNION ALL
SELECT 'ALL', count(*), avg(tempo_permanencia) FROM $build_admissions
