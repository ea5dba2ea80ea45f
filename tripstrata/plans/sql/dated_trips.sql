SELECT * EXCLUDE (invalid_reasons, is_valid) FROM screened
