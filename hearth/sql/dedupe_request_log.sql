SELECT request_id, requested_at, received_at, zip_text, channel FROM lookups_dedup
