SELECT page_path, territory, lang, mode, survey_year, sheet_id, col_no, nif, name, income
FROM report_pages
WHERE upper(territory) IN ('BRU', 'LQU', 'ALT', 'TE') AND upper(lang) IN ('CAS', 'EUS')
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY arrival DESC) = 1
