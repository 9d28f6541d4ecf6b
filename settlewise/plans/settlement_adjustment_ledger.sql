-- What each settlement posting changes for its shop-day, and the shop's balance after it.
WITH postings AS (
    SELECT DISTINCT shop_id, stat_date, created_at, CAST(coalesce(settlement_amount, 0) AS DECIMAL(18,2)) AS settlement_amount
    FROM shop_metric
),
entries AS (
    SELECT *, CAST(row_number() OVER by_day AS INTEGER) AS posting_no,
           settlement_amount - coalesce(lag(settlement_amount) OVER by_day, 0) AS adjustment
    FROM postings
    WINDOW by_day AS (PARTITION BY shop_id, stat_date ORDER BY created_at)
)
SELECT shop_id, stat_date, posting_no, created_at AS posted_at, settlement_amount,
       CAST(adjustment AS DECIMAL(18,2)) AS adjustment,
       CAST(sum(adjustment) OVER (PARTITION BY shop_id ORDER BY created_at, stat_date) AS DECIMAL(18,2)) AS balance
FROM entries
