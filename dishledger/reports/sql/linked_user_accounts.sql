-- uses: user_documents
WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, translate(
               trim(user_login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS login
    FROM user_documents
    WHERE well_formed
), reachable(user_id, other_id) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable AS r
    JOIN logins AS a ON a.user_id = r.other_id
    JOIN logins AS b ON a.login = b.login AND a.login != ''
)
SELECT user_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
