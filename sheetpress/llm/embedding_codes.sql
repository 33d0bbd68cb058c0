WITH RECURSIVE vectors AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector, len(embedding) // 4 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), points AS (
    SELECT vec_id, label, part_no, vector[part_no * width + 1:(part_no + 1) * width] AS point
    FROM vectors, range(4) AS numbers(part_no)
), codebooks AS (
    SELECT 0 AS round_no, part_no, row_number() OVER (PARTITION BY part_no ORDER BY vec_id) - 1 AS entry_no,
        point AS entry
    FROM points
    QUALIFY entry_no < 256
    UNION ALL
    SELECT round_no + 1, part_no, entry_no, coalesce(moved, entry)
    FROM codebooks LEFT JOIN (
        SELECT part_no, entry_no, list(component ORDER BY place) AS moved
        FROM (
            SELECT part_no, entry_no, place, floor(sum(x) / count(*)) AS component
            FROM (
                SELECT part_no, entry_no, unnest(point) AS x, generate_subscripts(point, 1) AS place
                FROM (
                    SELECT part_no, any_value(point) AS point,
                        min((round(list_distance(point, entry) ** 2), entry_no))[2] AS entry_no
                    FROM points JOIN codebooks USING (part_no)
                    GROUP BY vec_id, part_no
                )
            )
            GROUP BY part_no, entry_no, place
        )
        GROUP BY part_no, entry_no
    ) USING (part_no, entry_no)
    WHERE round_no < 4
), assigned AS (
    SELECT vec_id, label, part_no, min((round(list_distance(point, entry) ** 2)::BIGINT, entry_no)) AS nearest
    FROM points JOIN codebooks USING (part_no)
    WHERE round_no = 4
    GROUP BY vec_id, label, part_no
), coded AS (
    SELECT vec_id, label, string_agg(printf('%02x', nearest[2]), '' ORDER BY part_no) AS code,
        sum(nearest[1])::BIGINT AS error
    FROM assigned
    GROUP BY vec_id, label
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error, (
    SELECT sha256(string_agg(array_to_string(entry::BIGINT[], ','), ',' ORDER BY part_no, entry_no))
    FROM codebooks
    WHERE round_no = 4
) AS codebooks_sha256
FROM coded
