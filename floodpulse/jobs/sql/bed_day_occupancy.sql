WITH nights AS (
    SELECT cnes, dt_inter + unnest(range(tempo_permanencia))::INTEGER AS night
    FROM $build_admissions
), census AS (
    SELECT cnes, night, count(*) AS in_use FROM nights GROUP BY ALL
)
SELECT cnes, strftime(night, '%Y-%m') AS competencia,
    sum(in_use)::BIGINT AS bed_days,
    max(in_use) AS peak_beds,
    CASE WHEN capacidade_real_sus > 0
        THEN bed_days / (capacidade_real_sus * day(last_day(min(night))))
    END AS occupancy
FROM census JOIN $build_facilities USING (cnes)
GROUP BY cnes, competencia, capacidade_real_sus
