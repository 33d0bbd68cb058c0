SELECT sheet_id, col_no, row_no, property, answer,
    coalesce(CASE WHEN NOT contains(answer, ',') THEN try_cast(trunc(number) AS BIGINT) END, 0) AS whole_part
FROM typed_deliveries
WHERE source = 'archive' AND kind = 'combined'
