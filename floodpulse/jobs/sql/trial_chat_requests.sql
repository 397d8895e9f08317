SELECT row_number() OVER (ORDER BY line_no)::INTEGER AS case_no, line_no, id,
    [{'role': 'user', 'content': prompt}] AS messages
FROM $read_prompts
WHERE status = 'runnable'
QUALIFY case_no <= 50
