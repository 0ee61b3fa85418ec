SELECT request_id, state_text, limit_text,
  CASE WHEN limit_text IS NULL THEN 'limit_missing'
       WHEN NOT regexp_full_match(limit_s, '[0-9]+') THEN 'limit_not_a_whole_number'
       WHEN state_text IS NULL THEN 'state_missing' END AS reason
FROM rankings_parsed
WHERE limit_text IS NULL OR NOT regexp_full_match(limit_s, '[0-9]+') OR state_text IS NULL
