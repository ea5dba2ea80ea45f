SELECT * FROM source WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
