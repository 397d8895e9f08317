SELECT reply_id, prompt_id, municipality,
    CASE WHEN regexp_full_match(competence, '\d{4}-(0[1-9]|1[0-2])') THEN
        split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[competence[6:7]::INTEGER]
        || ' / ' || competence[1:4]
    END AS month_label,
    season,
    CASE WHEN is_fluvial THEN 'UBS Fluvial' ELSE 'Unidade Terrestre' END AS unit_label,
    parse_status,
    nivel_alerta,
    CASE WHEN nivel_alerta IN ('Médio', 'Alto') THEN nivel_alerta ELSE 'Baixo' END AS level_class,
    estrategia_logistica,
    CASE
        WHEN estrategia_logistica IN ('Tratamento Local', 'Remoção', 'Itinerância')
        THEN estrategia_logistica
        ELSE 'Padrão'
    END AS strategy_class,
    analise_situacional
FROM $parse_replies
