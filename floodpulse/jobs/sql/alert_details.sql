WITH listed AS (
    SELECT reply_id, list(action ORDER BY action_no) AS actions
    FROM $recommended_actions
    GROUP BY reply_id
)
SELECT prompt_id, feed.* EXCLUDE (prompt_id), coalesce(actions, []) AS actions
FROM $alert_feed AS feed LEFT JOIN listed USING (reply_id)
WHERE prompt_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY reply_id) = 1
