-- Each shop's 30-day paid money split across the three channels.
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
g AS (SELECT shop_id, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv_30d,
             coalesce(sum(user_pay) FILTER (WHERE channel = 'search'), 0) AS s,
             coalesce(sum(user_pay) FILTER (WHERE channel = 'short_video'), 0) AS v,
             coalesce(sum(user_pay) FILTER (WHERE channel = 'live'), 0) AS l
      FROM win GROUP BY 1)
SELECT shop_id, pay_gmv_30d, CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(s * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(s * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS search_share, CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(v * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(v * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS short_video_share,
       CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(l * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(l * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS live_share
FROM g ORDER BY shop_id
