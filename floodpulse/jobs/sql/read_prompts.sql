WITH records AS (
    SELECT line_no,
        CASE WHEN $is_json(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
            AS record
    FROM prompt_lines
), members AS (
    SELECT line_no, record IS NOT NULL AS is_object, record -> 'meta' AS meta,
        $json_text(record -> 'id') AS id, $json_text(record -> 'prompt') AS prompt
    FROM records
)
SELECT line_no,
    CASE WHEN NOT is_object THEN 'malformed' WHEN prompt <> '' THEN 'runnable' ELSE 'empty' END
        AS status,
    id,
    $json_text(meta -> 'cnes') AS cnes,
    CASE WHEN is_object THEN coalesce($json_text(meta -> 'municipality'), 'Unknown') END
        AS municipality,
    CASE WHEN is_object THEN coalesce($json_text(meta -> 'competence'), 'N/A') END AS competence,
    CASE WHEN is_object THEN coalesce($json_text(meta -> 'season'), 'N/A') END AS season,
    CASE (meta -> 'is_fluvial')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_fluvial,
    prompt
FROM members
