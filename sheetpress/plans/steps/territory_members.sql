SELECT sheet_id, col_no, territory, logo_1, logo_2, web, email FROM respondents JOIN attributes USING (territory)
