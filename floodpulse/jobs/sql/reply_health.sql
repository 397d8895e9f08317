SELECT date_trunc('hour', make_timestamp(epoch_us(replied_at))) AS hour_start,
    count(*) AS replies,
    count(*) FILTER (parse_status = 'direct') AS direct_replies,
    count(*) FILTER (parse_status = 'recovered') AS recovered_replies,
    count(*) FILTER (parse_status = 'raw') AS raw_replies,
    count(*) FILTER (nivel_alerta = 'Alto') AS high_alerts
FROM $parse_replies
GROUP BY hour_start
