SELECT coalesce(codufmun, 'ALL') AS codufmun, coalesce(competencia, 'ALL') AS competencia,
    count(DISTINCT cnes) AS facilities,
    count(*) AS facility_months,
    sum(total_internacoes)::BIGINT AS total_internacoes,
    sum(internacoes_hidricas)::BIGINT AS internacoes_hidricas,
    sum(total_producao_ap) AS total_producao_ap,
    count(*) FILTER (status_pressao IN ('High', 'Critical')) AS pressured_months,
    sum(total_internacoes) FILTER (capacidade_real_sus > 0)
        / sum(capacidade_real_sus) FILTER (capacidade_real_sus > 0) AS admissions_per_bed
FROM $build_monitoring AS monitoring
GROUP BY CUBE (monitoring.codufmun, monitoring.competencia)
HAVING count(*) > 0
