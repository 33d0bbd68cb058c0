WITH checks(check_name, failures) AS (
    VALUES
        ('nif_not_null', (SELECT count(*) FROM respondents WHERE nif IS NULL)),
        ('name_not_null', (SELECT count(*) FROM respondents WHERE name IS NULL)),
        ('sheet_known', (SELECT count(*) FROM respondents ANTI JOIN landed_sheets USING (sheet_id))),
        ('mode_accepted', (SELECT count(*) FROM respondents WHERE rejection = 'bad_mode')),
        ('territory_known', (SELECT count(*) FROM respondents WHERE NOT known_territory)),
        ('flag_accepted', (SELECT count(*) FROM answers WHERE unparsed AND kind = 'boolean')),
        ('number_accepted', (SELECT count(*) FROM answers WHERE unparsed AND kind <> 'boolean')),
        ('nif_unique', (SELECT count(*) FROM (SELECT 1 FROM respondents GROUP BY sheet_id, nif HAVING count(nif) > 1))),
        ('territory_code_unique', (SELECT count(*) FROM (
            SELECT 1 FROM territories WHERE code NOT IN (FROM missing) GROUP BY code HAVING count(*) > 1
        ))),
        ('message_key_unique', (SELECT count(*) FROM (
            SELECT 1 FROM message_catalog WHERE msg_key NOT IN (FROM missing) GROUP BY msg_key HAVING count(*) > 1
        )))
)
SELECT *, failures = 0 AS passed FROM checks
