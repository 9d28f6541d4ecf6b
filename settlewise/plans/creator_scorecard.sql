-- Clicks, orders and money by the creator whose content the customer clicked last.
WITH current_orders AS (
    SELECT order_id, shop_id, sku_id, user_id, user_pay, pay_time, writeoff_time, CAST(pay_time AS DATE) AS dt,
           coalesce(writeoff_gmv, 0::DECIMAL(10,2)) AS writeoff_gmv, coalesce(refund_amount, 0::DECIMAL(10,2)) AS refund_amount
    FROM voucher_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
),
click AS (SELECT DISTINCT ON (click_id) * FROM voucher_click),
credited AS (
    SELECT o.*, c.click_id, c.click_time, c.creator_id
    FROM current_orders o
    LEFT JOIN click c ON c.user_id = o.user_id AND c.sku_id = o.sku_id
        AND c.click_time <= o.pay_time AND c.click_time >= o.pay_time - INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.click_time DESC NULLS LAST, c.click_id DESC) = 1
),
looks AS (SELECT creator_id, count(*) AS clicks FROM click GROUP BY creator_id),
buys AS (
    SELECT creator_id, count(*) AS orders, sum(user_pay) AS pay, sum(writeoff_gmv) AS used, sum(refund_amount) AS refunded
    FROM credited GROUP BY creator_id
),
creators AS (SELECT creator_id FROM looks UNION SELECT creator_id FROM buys),
summed AS (
    SELECT k.creator_id, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders, CAST(coalesce(pay, 0) AS DECIMAL(18,2)) AS pay_gmv,
           CAST(coalesce(used, 0) AS DECIMAL(18,2)) AS writeoff_gmv, CAST(coalesce(refunded, 0) AS DECIMAL(18,2)) AS refund_amount
    FROM creators k
    LEFT JOIN looks l ON l.creator_id IS NOT DISTINCT FROM k.creator_id
    LEFT JOIN buys b ON b.creator_id IS NOT DISTINCT FROM k.creator_id
),
rated AS (
    SELECT *, CAST(writeoff_gmv * 100 AS HUGEINT) AS w, CAST(pay_gmv * 100 AS HUGEINT) AS p FROM summed
)
SELECT creator_id, clicks, orders, pay_gmv, writeoff_gmv, refund_amount,
       -- Half-up to 6 places, then to 4.
       CASE WHEN p > 0 THEN CAST(CAST(((2 * w * 1000000 + p) // (2 * p) + 50) // 100 AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS redemption_rate
FROM rated
ORDER BY creator_id
