-- Walk from every source id along distinct edges until an id without a
-- target (resolved), an id with several targets, or a revisited id (cycle).
WITH RECURSIVE edges AS (
    SELECT DISTINCT from_user_id AS src, to_user_id AS dst
    FROM user_migrations WHERE from_user_id IS NOT NULL AND to_user_id IS NOT NULL
), deg AS (
    SELECT src, count(*) AS n, min(dst) AS nxt FROM edges GROUP BY src
), walk AS (
    SELECT d.src AS start, d.src AS cur, 0 AS hops, [d.src] AS seen,
           CASE WHEN d.n > 1 THEN 'several_targets' END AS status
    FROM deg d
    UNION ALL
    SELECT w.start, d.nxt, w.hops + 1, list_append(w.seen, d.nxt),
           CASE WHEN list_contains(w.seen, d.nxt) THEN 'cycle'
                WHEN nd.n > 1 THEN 'several_targets'
                WHEN nd.src IS NULL THEN 'resolved' END
    FROM walk w
    JOIN deg d ON d.src = w.cur
    LEFT JOIN deg nd ON nd.src = d.nxt
    WHERE w.status IS NULL
)
SELECT start AS user_id,
       CASE WHEN status = 'resolved' THEN cur END AS canonical_user_id,
       CAST(CASE WHEN status = 'resolved' THEN hops END AS INTEGER) AS hops,
       status
FROM walk
WHERE status IS NOT NULL
