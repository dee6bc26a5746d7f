SELECT user_id, joindate, last_modified, identity, email, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_modified DESC NULLS LAST,
                                 joindate NULLS LAST, identity NULLS LAST, email NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY user_id) AS versions
    FROM users)
WHERE rn = 1
