WITH texts AS (
    SELECT *,
        regexp_replace(regexp_replace($stripped(reply), '^```(json)?', ''), '```$', '') AS unfenced,
        $stripped(unfenced) AS whole,
        regexp_extract(whole, '(?s)\{.*\}') AS braced
    FROM model_replies
), classed AS (
    SELECT *,
        CASE
            WHEN $is_json(whole) THEN 'direct'
            WHEN $is_json(braced) THEN 'recovered'
            ELSE 'raw'
        END AS parse_status,
        CASE parse_status WHEN 'direct' THEN whole WHEN 'recovered' THEN braced END AS response,
        response -> 'recomendacoes_prioritarias' AS actions
    FROM texts
)
SELECT reply_id, prompt_id, replied_at, meta.*, parse_status,
    $json_text(response -> 'analise_situacional') AS analise_situacional,
    CASE WHEN json_type(actions) = 'ARRAY'
        THEN [$json_text(item) FOR item IN json_extract(actions, '$[*]')]
    END AS recomendacoes_prioritarias,
    $json_text(response -> 'nivel_alerta') AS nivel_alerta,
    $json_text(response -> 'estrategia_logistica') AS estrategia_logistica,
    response AS response_json,
    CASE WHEN parse_status = 'raw' THEN reply END AS response_raw
FROM classed
