WITH checked AS (
    SELECT reply_id,
        CASE
            WHEN parse_status = 'raw' THEN ['unparsed']
            WHEN json_type(response_json) <> 'OBJECT' THEN ['not_object']
            ELSE if(analise_situacional <> '', [], ['no_analysis'])
                || if(len(recomendacoes_prioritarias) = 3
                    AND list_count(recomendacoes_prioritarias) = 3, [], ['not_three_actions'])
                || if(nivel_alerta IN ('Baixo', 'Médio', 'Alto'), [], ['bad_level'])
                || if(estrategia_logistica IN ('Tratamento Local', 'Remoção', 'Itinerância'),
                    [], ['bad_strategy'])
        END AS violations
    FROM $parse_replies
)
SELECT reply_id, len(violations) = 0 AS is_valid, violations FROM checked
