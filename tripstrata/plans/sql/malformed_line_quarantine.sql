SELECT file_name, line_no, line_text,
       CASE WHEN line_text = header_text THEN 'repeated_header'
            WHEN NOT regexp_full_match(line_text, '[^"]*("[^"]*"[^"]*)*') THEN 'unclosed_quote'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS problem,
       if(problem = 'unclosed_quote', NULL, len(fields))::INTEGER AS field_count
FROM export_fields
WHERE NOT is_header AND problem IS NOT NULL
