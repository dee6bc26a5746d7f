-- Merge-table findings. A cycle member is an id that some walk along edges
-- leads back to; its edge_count is the number of edges inside its strongly
-- connected component, which is the cycle's length for a simple cycle.
WITH RECURSIVE raw AS (
    SELECT from_user_id AS src, to_user_id AS dst FROM user_migrations
    WHERE from_user_id IS NOT NULL AND to_user_id IS NOT NULL
), edges AS (SELECT DISTINCT src, dst FROM raw),
reach(a, b) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b
), comp AS (
    SELECT r.a AS x, r.b AS y FROM reach r JOIN reach s ON s.a = r.b AND s.b = r.a
)
SELECT 'repeated_target' AS problem, dst AS user_id, count(*) AS edge_count FROM edges GROUP BY dst HAVING count(*) > 1
UNION ALL
SELECT 'several_targets', src, count(*) FROM edges GROUP BY src HAVING count(*) > 1
UNION ALL
SELECT 'in_cycle', c.x, count(*) FROM comp c JOIN edges e ON e.src = c.y JOIN comp c2 ON c2.x = c.x AND c2.y = e.dst GROUP BY c.x
UNION ALL
SELECT 'self_edge', src, 1 FROM edges WHERE src = dst
UNION ALL
SELECT 'repeated_row', src, sum(n) FROM (SELECT src, dst, count(*) AS n FROM raw GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY src
