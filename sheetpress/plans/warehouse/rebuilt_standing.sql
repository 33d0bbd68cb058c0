SELECT survey_year, nif, sheet_id, col_no, territory, mode, income, false AS refreshed FROM standing
