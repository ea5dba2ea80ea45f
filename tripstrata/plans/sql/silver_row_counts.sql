SELECT count(*) AS audit_rows,
       count(*) FILTER (is_valid_trip) AS clean_rows,
       count(*) FILTER (NOT is_valid_trip) AS invalid_rows,
       count(*) FILTER (is_valid_trip IS NULL) AS undecided_rows
FROM audited
