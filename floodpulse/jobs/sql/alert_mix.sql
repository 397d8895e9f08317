WITH latest AS (
    SELECT * REPLACE (
        coalesce(municipality, 'Unknown') AS municipality, coalesce(season, 'N/A') AS season
    )
    FROM $alert_feed JOIN (SELECT reply_id, replied_at FROM model_replies) USING (reply_id)
    WHERE prompt_id IS NOT NULL AND parse_status <> 'raw'
    QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT municipality, season, level_class, strategy_class,
    count(*) AS alerts,
    count(*) FILTER (nivel_alerta IS DISTINCT FROM level_class) AS defaulted_levels,
    count(*) / sum(count(*)) OVER (PARTITION BY municipality, season) AS share
FROM latest
GROUP BY municipality, season, level_class, strategy_class
