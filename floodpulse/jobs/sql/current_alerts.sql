WITH usable AS (
    SELECT $padded(meta.cnes) AS cnes, meta.competence, replied_at, feed.*
    FROM $alert_feed AS feed JOIN model_replies USING (reply_id)
    WHERE parse_status <> 'raw' AND month_label IS NOT NULL
)
SELECT cnes, competence, reply_id, level_class, strategy_class, analise_situacional
FROM usable
WHERE cnes IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnes ORDER BY competence DESC, replied_at DESC, reply_id DESC
) = 1
