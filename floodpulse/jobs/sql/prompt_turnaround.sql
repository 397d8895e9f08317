SELECT line_no, id, reply_id,
    epoch_us(replied_at) - epoch_us(queued_at) AS wait_micros,
    reply_id IS NULL AS timed_out
FROM $read_prompts
JOIN prompt_lines USING (line_no)
LEFT JOIN model_replies
    ON prompt_id = id AND epoch_us(replied_at) - epoch_us(queued_at) BETWEEN 0 AND 3600000000
WHERE status = 'runnable'
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY replied_at, reply_id) = 1
