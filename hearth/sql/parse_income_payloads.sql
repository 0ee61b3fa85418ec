SELECT response_id, position, "NAME", "B19013_001E", state, county FROM income_records
