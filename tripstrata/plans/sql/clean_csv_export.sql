SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE _source_file), '[\r\n]', ' ', 'g'), '')
FROM (SELECT unnest(given) FROM audited WHERE is_valid_trip)
