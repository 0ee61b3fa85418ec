SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS window_start, state_name,
  CAST(count(*) AS BIGINT) AS requests, CAST(sum(CASE WHEN found THEN 1 ELSE 0 END) AS BIGINT) AS found
FROM lookup_answers GROUP BY ALL
