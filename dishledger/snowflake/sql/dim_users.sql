-- uses: user_documents
SELECT user_id, user_name, user_login
FROM user_documents
WHERE well_formed
QUALIFY seq = min(seq) OVER (PARTITION BY user_id)
