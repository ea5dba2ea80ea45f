SELECT *,
       line_no = min(line_no) OVER file AS is_header,
       arg_min(fields, line_no) OVER file AS header,
       arg_min(line_text, line_no) OVER file AS header_text
FROM (
  SELECT *,
         list_transform(
           regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1),
           lambda f: if(f LIKE '"%', regexp_replace(f[2:], '"("?)', '\1', 'g'), f)
         ) AS fields
  FROM source
  WHERE trim(line_text, ' ') <> ''
)
WINDOW file AS (PARTITION BY folder, file_name)
