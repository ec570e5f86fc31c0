-- uses: events_user_balance, events_user_rank
WITH balances AS (
    SELECT user_id, balance, event_ts AS balance_ts
    FROM events_user_balance
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1
), ranks AS (
    SELECT user_id, rank_id, rank_name, event_ts AS rank_ts
    FROM events_user_rank
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT * FROM balances FULL JOIN ranks USING (user_id)
