-- Shops split at the medians of 30-day paid money and redemption rate from orders.
WITH current_orders AS (
    SELECT order_id, shop_id, sku_id, user_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           creator_level, original_price, deal_price, coalesce(quantity, 1) AS quantity,
           coalesce(merchant_discount, 0::DECIMAL(10,2)) AS merchant_discount,
           coalesce(platform_subsidy, 0::DECIMAL(10,2)) AS platform_subsidy,
           user_pay, pay_time, writeoff_status, writeoff_time,
           coalesce(writeoff_gmv, 0::DECIMAL(10,2)) AS writeoff_gmv,
           refund_status, refund_time,
           coalesce(refund_amount, 0::DECIMAL(10,2)) AS refund_amount,
           refund_reason, created_at, CAST(pay_time AS DATE) AS dt
    FROM voucher_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
),
obounds AS (SELECT max(dt) - 29 AS lo, max(dt) AS hi FROM current_orders),
win AS (SELECT o.* FROM current_orders o, obounds WHERE o.dt BETWEEN lo AND hi),
g AS (SELECT shop_id, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv_30d, sum(writeoff_gmv) AS w FROM win GROUP BY 1),
r AS (SELECT *, CASE WHEN pay_gmv_30d = 0 THEN NULL ELSE (sign(CAST(round(w * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(w * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))))) END AS r6, CAST(round(pay_gmv_30d * 100) AS HUGEINT) AS g2 FROM g),
m AS (SELECT median(g2) AS mg, median(r6) AS mr FROM r)
SELECT shop_id, pay_gmv_30d, CAST(CAST(r6 AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS writeoff_rate_30d,
       CASE WHEN g2 >= mg AND coalesce(r6 >= mr, false) THEN 'Q1' WHEN g2 >= mg THEN 'Q2'
            WHEN coalesce(r6 >= mr, false) THEN 'Q3' ELSE 'Q4' END AS quadrant
FROM r, m
