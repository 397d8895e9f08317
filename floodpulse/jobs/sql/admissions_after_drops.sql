WITH towns AS (
    SELECT codufmun, $first_day(competencia) AS start, estacao_amazonica,
        bool_or(abrupt_drop) AS had_drop
    FROM $build_monitoring JOIN $peak_and_drop_figures USING (cnes, competencia)
    WHERE competencia < (SELECT max(competencia) FROM $build_monitoring)
    GROUP BY ALL
), admitted AS (
    SELECT munic_res AS codufmun, date_trunc('month', dt_inter)::DATE AS start,
        count(*) AS records, count(*) FILTER (diag_princ LIKE 'A0%') AS waterborne
    FROM $build_admissions
    GROUP BY ALL
)
SELECT estacao_amazonica, had_drop, count(*) AS municipality_months,
    coalesce(sum(same.records), 0)::BIGINT AS admissions_same,
    coalesce(sum(later.records), 0)::BIGINT AS admissions_next,
    coalesce(sum(later.waterborne), 0)::BIGINT AS waterborne_next,
    admissions_next / nullif(admissions_same, 0) AS growth
FROM towns
LEFT JOIN admitted AS same USING (codufmun, start)
LEFT JOIN admitted AS later
    ON later.codufmun = towns.codufmun AND later.start = towns.start + INTERVAL 1 MONTH
GROUP BY estacao_amazonica, had_drop
