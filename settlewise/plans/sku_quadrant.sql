-- SKUs of the last 30 days split at the medians of order count and redemption rate.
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
per_sku AS (SELECT sku_id, count(*) AS orders_30d, sum(user_pay) AS pay, sum(writeoff_gmv) AS wo FROM win GROUP BY 1),
rated AS (SELECT *, CASE WHEN pay = 0 THEN NULL ELSE (sign(CAST(round(wo * 100) AS HUGEINT)) * sign(CAST(round(pay * 100) AS HUGEINT)) * ((2 * abs(CAST(round(wo * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay * 100) AS HUGEINT))))) END AS r6 FROM per_sku),
med AS (SELECT median(orders_30d) AS m_o, median(r6) AS m_r FROM rated)
SELECT sku_id, CAST(orders_30d AS BIGINT) AS orders_30d,
       CAST(CAST(r6 AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS writeoff_rate_30d,
       CASE WHEN orders_30d >= m_o AND coalesce(r6 >= m_r, false) THEN 'Q1' WHEN orders_30d >= m_o THEN 'Q2'
            WHEN coalesce(r6 >= m_r, false) THEN 'Q3' ELSE 'Q4' END AS quadrant
FROM rated, med ORDER BY sku_id
