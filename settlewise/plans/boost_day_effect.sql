-- Channel boost weekdays against other days.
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
origin AS (SELECT min(dt) AS d0 FROM current_orders),
tagged AS (SELECT o.*, ((dt - d0) % 30 + 30) % 30 < 7 AS in_super_sale,
                  coalesce((channel = 'short_video' AND isodow(dt) IN (3, 6)) OR (channel = 'live' AND isodow(dt) IN (4, 7)), false) AS is_boost_day
           FROM current_orders o, origin),
g AS (SELECT channel, is_boost_day, count(DISTINCT dt) AS days, count(*) AS orders,
             CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv, sum(writeoff_gmv) AS wo
      FROM tagged GROUP BY 1, 2)
SELECT channel, is_boost_day, CAST(days AS BIGINT) AS days, CAST(orders AS BIGINT) AS orders,
       CAST(CASE WHEN CAST(round(days * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(orders * 1) AS HUGEINT)) * sign(CAST(round(days * 1) AS HUGEINT)) * ((2 * abs(CAST(round(orders * 1) AS HUGEINT) * 10000) + abs(CAST(round(days * 1) AS HUGEINT))) // (2 * abs(CAST(round(days * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS orders_per_day, pay_gmv, CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(wo * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(wo * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate
FROM g ORDER BY channel, is_boost_day
