WITH placed AS MATERIALIZED (
    SELECT cnes, competencia, estacao_amazonica, is_ubs_fluvial,
        list_transform(
            [total_producao_ap, total_internacoes, internacoes_hidricas],
            lambda volume: ln(1 + greatest(volume, 0))
        ) AS point
    FROM $build_monitoring
), cases AS (
    SELECT placed.*, reply_id
    FROM $escalation_audit AS audit
    JOIN $reply_shape_check USING (reply_id)
    JOIN model_replies USING (reply_id)
    JOIN placed ON placed.cnes = audit.cnes AND competencia = audit.competence
    WHERE is_valid AND verdict IN ('escalated', 'not_required')
    QUALIFY row_number() OVER (
        PARTITION BY placed.cnes, competencia ORDER BY replied_at DESC, reply_id DESC
    ) = 1
), nearest AS (
    SELECT own.cnes, own.competencia, reply_id,
        round(list_distance(own.point, cases.point), 9) AS distance
    FROM placed AS own
    LEFT JOIN cases ON cases.competencia < own.competencia
        AND cases.estacao_amazonica = own.estacao_amazonica
        AND cases.is_ubs_fluvial = own.is_ubs_fluvial
    QUALIFY row_number() OVER (
        PARTITION BY own.cnes, own.competencia ORDER BY distance, reply_id
    ) <= 3
)
SELECT cnes, competencia,
    coalesce(list(reply_id ORDER BY distance, reply_id) FILTER (reply_id IS NOT NULL), [])
        AS example_reply_ids,
    min(distance) AS nearest_distance
FROM nearest
GROUP BY ALL
