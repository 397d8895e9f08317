WITH entries AS (
    SELECT $padded(cnes) AS id, $stripped(codufmun) AS place, $stripped(tpgestao) AS management, *
    FROM facility_registry
    QUALIFY row_number() OVER (PARTITION BY id, place[1:2] ORDER BY cnes) = 1
), trade_names AS (
    SELECT $padded(cnes) AS id, min(nullif(fantasia, '')) AS no_estabelecimento
    FROM facility_names
    GROUP BY id
), bed_totals AS (
    SELECT $padded(cnes) AS id,
        sum($number(qt_exist)) AS existing, sum($number(qt_sus)) AS contracted
    FROM beds
    GROUP BY id
)
SELECT place[1:2] AS coduf, id AS cnes, place AS codufmun, tp_unid, management AS tpgestao, cod_cep,
    latitude, longitude, no_estabelecimento,
    coalesce(existing, 0) AS qt_exist,
    coalesce(contracted, 0) AS qt_sus,
    coalesce($stripped(tp_unid) = '73', false) AS is_ubs_fluvial,
    CASE WHEN management IN ('M', 'E') AND qt_sus = 0 THEN qt_exist ELSE qt_sus END
        AS capacidade_real_sus
FROM entries LEFT JOIN trade_names USING (id) LEFT JOIN bed_totals USING (id)
WHERE id IS NOT NULL AND length(place) >= 2
