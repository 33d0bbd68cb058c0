SELECT sheet_id, col_no, lang, property, answer, percentage AS shown
FROM figures
WHERE (mode = 'entidades' AND property IN ('ind1d', 'ind1h', 'ind1a', 'ind20d', 'ind254'))
    OR (mode = 'autonomas' AND property IN ('ind1agrupadod', 'ind1agrupadoh', 'ind1agrupadoa', 'ind254A'))
