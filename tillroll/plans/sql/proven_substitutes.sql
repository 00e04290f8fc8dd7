WITH offered AS (
    SELECT DISTINCT item_id, offered_id, accepted, location_id,
           coalesce(CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                          AND date_id NOT LIKE '0000%' THEN TRY_CAST(date_id AS DATE)::VARCHAR END,
                    date_id)
    FROM item_swaps
    WHERE accepted IS NOT NULL AND item_id <> '' AND offered_id <> '' AND item_id <> offered_id
),
rated AS (
    SELECT item_id, offered_id, count(*) AS offers, count_if(accepted)::BIGINT AS taken,
           (taken / offers + 1.96 ^ 2 / 2 / offers
            - 1.96 * sqrt(taken * (offers - taken) / offers ^ 3 + 1.96 ^ 2 / 4 / offers ^ 2))
           / (1 + 1.96 ^ 2 / offers) AS assured_rate
    FROM offered
    GROUP BY item_id, offered_id
    HAVING taken > 0
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY assured_rate DESC, offered_id)::INTEGER AS place,
       offered_id, offers, taken, assured_rate
FROM rated
QUALIFY place <= 3
