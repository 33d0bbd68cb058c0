SELECT survey_year, page_path, count(*) AS claims, count(DISTINCT nif) AS tax_ids, count(DISTINCT name) AS names,
    count(DISTINCT mode) AS modes,
    arg_min(sheet_id, arrival) AS first_sheet_id, arg_min(col_no, arrival) AS first_col_no,
    arg_max(sheet_id, arrival) AS last_sheet_id, arg_max(col_no, arrival) AS last_col_no
FROM report_pages
GROUP BY survey_year, page_path
HAVING count(*) > 1
