-- Each shop's share and rank of its channel's daily paid money.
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
g AS (SELECT dt, channel, shop_id, CAST(sum(user_pay) AS DECIMAL(18,2)) AS gmv FROM current_orders GROUP BY 1, 2, 3),
t AS (SELECT *, CAST(sum(gmv) OVER (PARTITION BY dt, channel) AS DECIMAL(18,2)) AS group_total FROM g)
SELECT dt, channel, shop_id, gmv, group_total, CAST(CASE WHEN CAST(round(group_total * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(gmv * 100) AS HUGEINT)) * sign(CAST(round(group_total * 100) AS HUGEINT)) * ((2 * abs(CAST(round(gmv * 100) AS HUGEINT) * 1000000) + abs(CAST(round(group_total * 100) AS HUGEINT))) // (2 * abs(CAST(round(group_total * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS share,
       CAST(rank() OVER (PARTITION BY dt, channel ORDER BY gmv DESC) AS BIGINT) AS rank
FROM t
