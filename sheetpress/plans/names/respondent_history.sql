WITH versioned AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY nif ORDER BY arrival) AS version
    FROM (
        SELECT *, [name, territory, mode] IS DISTINCT FROM lag([name, territory, mode]) OVER (
            PARTITION BY nif ORDER BY arrival
        ) AS changed
        FROM valid
    )
)
SELECT nif, version, name, territory, mode, count(*) AS submissions, min(arrived_at) AS valid_from,
    lead(min(arrived_at)) OVER (PARTITION BY nif ORDER BY version) AS valid_to
FROM versioned
GROUP BY nif, version, name, territory, mode
