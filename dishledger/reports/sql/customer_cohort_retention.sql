-- uses: closed_order_documents
WITH members AS (
    SELECT user_id, date_trunc('month', min(order_ts))::DATE AS cohort_month
    FROM closed_order_documents
    GROUP BY user_id
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM closed_order_documents JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
