SELECT cnes, competencia, estacao_amazonica, total_producao_ap,
    total_producao_ap > high_fence AS is_high, if(is_high, high_fence, low_fence) AS fence
FROM $production_with_fences
WHERE total_producao_ap NOT BETWEEN low_fence AND high_fence
