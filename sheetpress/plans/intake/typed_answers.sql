SELECT sheet_id, col_no, property, kind, answer, number, flag, reason_code FROM answers
