SELECT munic_res, codufmun, estacao_amazonica,
    count(*) AS records,
    avg(tempo_permanencia) AS mean_stay,
    munic_res = codufmun AS is_local,
    count(*) / sum(count(*)) OVER (PARTITION BY munic_res, estacao_amazonica) AS share
FROM $build_admissions JOIN $build_facilities USING (cnes)
GROUP BY munic_res, codufmun, estacao_amazonica
