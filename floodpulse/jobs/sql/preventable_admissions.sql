WITH leading_rows AS (
    SELECT n_aih, munic_res, replace(diag_princ, '.', '') AS code
    FROM $build_admissions
    QUALIFY row_number() OVER (
        PARTITION BY n_aih ORDER BY dt_inter, munic_res, diag_princ NULLS LAST
    ) = 1
), stays AS (
    SELECT munic_res, first_day, discharge - first_day AS days, regexp_matches(code,
        '^(A(0\d|1[5-9]|3[3-7]|46|5[0-3]|95)|B(0[56]|16|26|5[0-4]|77)|D50'
        || '|E(1[0-4]|4[0-6]|5\d|6[0-4]|86)|G(000|4[0156])|H66|I(0[0-2]|1[01]|20|50|6[3-79])'
        || '|J(0[0-36]|1[34]|15[3489]|181|2[01]|31|4[0-7]|81)|K(2[5-8]|92[0-2])|L0[1-48]'
        || '|N(1[0-2]|3[04]|390|7[0-356])|O23|P350)'
    ) AS is_preventable
    FROM leading_rows JOIN $patient_stays USING (n_aih)
)
SELECT munic_res, strftime(first_day, '%Y-%m') AS competencia,
    $season(first_day) AS estacao_amazonica,
    count(*) AS stays,
    count(*) FILTER (is_preventable) AS preventable_stays,
    count(*) FILTER (is_preventable) / count(*) AS preventable_share,
    coalesce(sum(days) FILTER (is_preventable), 0)::BIGINT AS preventable_days
FROM stays
GROUP BY ALL
