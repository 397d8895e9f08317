WITH centred AS (
    SELECT is_ubs_fluvial, cnes,
        (estacao_amazonica = 'Vazante')::INTEGER AS low_water,
        low_water - avg(low_water) OVER facility AS x,
        ln(1 + total_producao_ap) - avg(ln(1 + total_producao_ap)) OVER facility AS y
    FROM $build_monitoring
    WHERE total_producao_ap >= 0
    WINDOW facility AS (PARTITION BY cnes)
), fitted AS (
    SELECT *, sum(x * y) OVER unit_type / nullif(sum(x * x) OVER unit_type, 0) AS low_water_effect
    FROM centred
    WINDOW unit_type AS (PARTITION BY is_ubs_fluvial)
)
SELECT is_ubs_fluvial, count(*) AS facility_months, count(DISTINCT cnes) AS facilities,
    low_water_effect,
    CASE WHEN facility_months - facilities > 1 THEN sqrt(
        sum((y - low_water_effect * x) ** 2) / (facility_months - facilities - 1) / sum(x * x)
    ) END AS std_error,
    100 * (exp(low_water_effect) - 1) AS change_percent
FROM fitted
GROUP BY is_ubs_fluvial, low_water_effect
