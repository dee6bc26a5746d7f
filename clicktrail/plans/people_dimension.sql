-- One row per person: ids tied by merges, in either direction, or by an equal identity.
WITH RECURSIVE ties AS (
    SELECT from_user_id AS a, to_user_id AS b FROM user_migrations
    UNION SELECT to_user_id, from_user_id FROM user_migrations
    UNION SELECT x.user_id, y.user_id FROM users x JOIN users y ON x.identity = y.identity AND x.identity <> ''
), ids AS (
    SELECT user_id FROM users WHERE user_id IS NOT NULL
    UNION SELECT from_user_id FROM user_migrations WHERE from_user_id IS NOT NULL
    UNION SELECT to_user_id FROM user_migrations WHERE to_user_id IS NOT NULL
), reach AS (
    SELECT user_id, user_id AS other FROM ids
    UNION SELECT r.user_id, t.b FROM reach r JOIN ties t ON t.a = r.other WHERE t.b IS NOT NULL
), person AS (
    SELECT user_id, min(other) AS person_id FROM reach GROUP BY 1
), rows AS (
    SELECT p.person_id, u.* FROM users u JOIN person p ON p.user_id = u.user_id
), identities AS (
    SELECT person_id, identity FROM rows WHERE identity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY last_modified DESC NULLS LAST, identity) = 1
), emails AS (
    SELECT person_id, email FROM rows WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY last_modified DESC NULLS LAST, email) = 1
)
SELECT p.person_id, p.user_ids, r.joindate, r.last_modified, i.identity, e.email
FROM (SELECT person_id, count(*) AS user_ids FROM person GROUP BY 1) p
LEFT JOIN (SELECT person_id, min(joindate) AS joindate, max(last_modified) AS last_modified FROM rows GROUP BY 1) r
    ON r.person_id = p.person_id
LEFT JOIN identities i ON i.person_id = p.person_id
LEFT JOIN emails e ON e.person_id = p.person_id
