SELECT sheet_id, name, col_no, nif
FROM respondents
WHERE known_territory AND name IS NOT NULL
QUALIFY col_no = min(col_no) OVER (PARTITION BY sheet_id, name)
