SELECT *
FROM (
    SELECT reply_id,
        generate_subscripts(recomendacoes_prioritarias, 1)::INTEGER AS action_no,
        unnest(recomendacoes_prioritarias) AS action,
        prompt_id, municipality, competence, nivel_alerta
    FROM $parse_replies
)
WHERE action IS NOT NULL
