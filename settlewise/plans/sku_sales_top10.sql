-- Ten best-selling SKUs of each shop over the last 30 days.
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
g AS (SELECT shop_id, sku_id, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv_30d, CAST(count(*) AS BIGINT) AS orders_30d
      FROM win GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY pay_gmv_30d DESC, sku_id) AS INTEGER) AS position FROM g)
SELECT shop_id, position, sku_id, pay_gmv_30d, orders_30d FROM r WHERE position <= 10 ORDER BY shop_id, position
