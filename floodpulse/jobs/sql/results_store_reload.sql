SELECT prompt_id AS id, cnes, municipality, competence, season, is_fluvial,
    parse_status <> 'raw' AS has_response, analise_situacional, recomendacoes_prioritarias,
    nivel_alerta, estrategia_logistica, response_raw
FROM $parse_replies
