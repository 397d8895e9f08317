SELECT munic_res,
    count(*) FILTER (estacao_amazonica = 'Vazante') AS low_water_records,
    count(*) FILTER (estacao_amazonica = 'Vazante' AND diag_princ LIKE 'A0%')
        AS low_water_waterborne,
    count(*) FILTER (estacao_amazonica = 'Cheia') AS flood_records,
    count(*) FILTER (estacao_amazonica = 'Cheia' AND diag_princ LIKE 'A0%') AS flood_waterborne,
    low_water_waterborne * flood_records / nullif(low_water_records * flood_waterborne, 0)
        AS share_ratio
FROM $build_admissions
GROUP BY munic_res
