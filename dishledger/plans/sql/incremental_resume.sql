-- uses: user_documents
WITH run_times(run_at) AS (
    VALUES (TIMESTAMP '2023-12-01'), (TIMESTAMP '2024-02-01'),
           (TIMESTAMP '2024-05-01'), (TIMESTAMP '2024-06-01')
), runs AS (
    SELECT run_at, lag(cursor_after, 1, -1) OVER (ORDER BY run_at) AS cursor_before, cursor_after
    FROM (
        SELECT run_at, greatest(max(seq), -1) AS cursor_after
        FROM run_times LEFT JOIN user_documents ON fetched_at < run_at
        GROUP BY run_at
    )
), reads AS (
    SELECT runs.*, seq, well_formed,
           well_formed AND seq = min(seq) OVER (PARTITION BY user_id, well_formed) AS inserts
    FROM runs LEFT JOIN user_documents ON fetched_at < run_at AND seq > cursor_before
)
SELECT run_at, cursor_before, cursor_after, count(seq) AS rows_read,
       count(*) FILTER (NOT well_formed) AS rows_rejected,
       count(*) FILTER (inserts) AS users_inserted,
       (sum(count(*) FILTER (inserts)) OVER (ORDER BY run_at))::BIGINT AS users_total
FROM reads
GROUP BY run_at, cursor_before, cursor_after
