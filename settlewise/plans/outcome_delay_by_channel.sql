-- Per channel: open orders and mean days to redemption and to refund.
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
g AS (SELECT channel, count(*) AS orders,
             count(*) FILTER (WHERE writeoff_time IS NULL AND refund_time IS NULL) AS open_orders,
             sum(CASE WHEN writeoff_time IS NOT NULL THEN CAST(writeoff_time AS DATE) - dt END) AS ws,
             count(*) FILTER (WHERE writeoff_time IS NOT NULL) AS wn,
             sum(CASE WHEN refund_time IS NOT NULL THEN CAST(refund_time AS DATE) - dt END) AS rs,
             count(*) FILTER (WHERE refund_time IS NOT NULL) AS rn
      FROM current_orders GROUP BY 1)
SELECT channel, CAST(orders AS BIGINT) AS orders, CAST(open_orders AS BIGINT) AS open_orders,
       CASE WHEN wn = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(ws * 1) AS HUGEINT)) * sign(CAST(round(wn * 1) AS HUGEINT)) * ((2 * abs(CAST(round(ws * 1) AS HUGEINT) * 10000) + abs(CAST(round(wn * 1) AS HUGEINT))) // (2 * abs(CAST(round(wn * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(ws * 1) AS HUGEINT)) * sign(CAST(round(wn * 1) AS HUGEINT)) * ((2 * abs(CAST(round(ws * 1) AS HUGEINT) * 10000) + abs(CAST(round(wn * 1) AS HUGEINT))) // (2 * abs(CAST(round(wn * 1) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_writeoff_days,
       CASE WHEN rn = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(rs * 1) AS HUGEINT)) * sign(CAST(round(rn * 1) AS HUGEINT)) * ((2 * abs(CAST(round(rs * 1) AS HUGEINT) * 10000) + abs(CAST(round(rn * 1) AS HUGEINT))) // (2 * abs(CAST(round(rn * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(rs * 1) AS HUGEINT)) * sign(CAST(round(rn * 1) AS HUGEINT)) * ((2 * abs(CAST(round(rs * 1) AS HUGEINT) * 10000) + abs(CAST(round(rn * 1) AS HUGEINT))) // (2 * abs(CAST(round(rn * 1) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_refund_days
FROM g ORDER BY channel
