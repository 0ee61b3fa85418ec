SELECT 'zip_lookups' AS source, request_id, requested_at, received_at,
  (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay_seconds
FROM lookups_dedup WHERE (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 > 3600
UNION ALL
SELECT 'ranking_requests', request_id, requested_at, received_at,
  (epoch_us(received_at) - epoch_us(requested_at)) / 1e6
FROM rankings_dedup WHERE (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 > 3600
