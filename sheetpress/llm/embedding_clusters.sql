WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT 0 AS round_no, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 40
    UNION ALL
    SELECT round_no + 1, cluster, coalesce(moved, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(component ORDER BY place) AS moved
        FROM (
            SELECT cluster, place, floor(sum(point[place]) / count(*)) AS component
            FROM (
                SELECT any_value(point) AS point,
                    min((round(list_distance(point, centroid) ** 2), cluster))[2] AS cluster
                FROM points, centroids
                GROUP BY vec_id
            ), generate_series(1, 64) AS places(place)
            GROUP BY cluster, place
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE round_no < 5
), assigned AS (
    SELECT vec_id, cluster, centroid, round(list_distance(point, centroid) ** 2)::BIGINT AS distance
    FROM points, centroids
    WHERE round_no = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid::BIGINT[], ',')) AS centroid_sha256
FROM assigned
