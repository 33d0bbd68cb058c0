SELECT name, row_number() OVER (ORDER BY min(arrival)) AS seen_rank, arg_min(sheet_id, arrival) AS sheet_id,
    arg_min(col_no, arrival) AS col_no, arg_min(nif, arrival) AS nif, count(*) AS respondents,
    count(DISTINCT valid.nif) AS tax_ids
FROM valid
WHERE name IS NOT NULL
GROUP BY name
