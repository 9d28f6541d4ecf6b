-- Per shop: unredeemed orders and mean days to redemption.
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
g AS (SELECT shop_id, count(*) FILTER (WHERE writeoff_time IS NULL) AS unredeemed_orders,
             sum(CASE WHEN writeoff_time IS NOT NULL THEN CAST(writeoff_time AS DATE) - dt END) AS s,
             count(*) FILTER (WHERE writeoff_time IS NOT NULL) AS n
      FROM current_orders GROUP BY 1)
SELECT shop_id, CAST(unredeemed_orders AS BIGINT) AS unredeemed_orders,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(s * 1) AS HUGEINT)) * sign(CAST(round(n * 1) AS HUGEINT)) * ((2 * abs(CAST(round(s * 1) AS HUGEINT) * 10000) + abs(CAST(round(n * 1) AS HUGEINT))) // (2 * abs(CAST(round(n * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(s * 1) AS HUGEINT)) * sign(CAST(round(n * 1) AS HUGEINT)) * ((2 * abs(CAST(round(s * 1) AS HUGEINT) * 10000) + abs(CAST(round(n * 1) AS HUGEINT))) // (2 * abs(CAST(round(n * 1) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_writeoff_days
FROM g
