SELECT count(DISTINCT arrival) AS respondents, count(*) AS wanted_pages, count(DISTINCT page_path) AS written_pages
FROM report_pages
