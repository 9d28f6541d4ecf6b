-- Thirty-day funnel from exposure to paid money per channel and account type.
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
traffic AS (
    SELECT CAST(stat_hour AS DATE) AS stat_date, shop_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           max(creator_level) AS creator_level,
           CAST(coalesce(sum(exposure), 0) AS BIGINT) AS exposure,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(detail_views), 0) AS BIGINT) AS detail_views
    FROM (SELECT * FROM traffic_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingest_time) = 1)
    GROUP BY 1, 2, 3, 4
),
tbounds AS (SELECT max(stat_date) - 29 AS lo, max(stat_date) AS hi FROM traffic),
twin AS (SELECT t.* FROM traffic t, tbounds WHERE t.stat_date BETWEEN lo AND hi),
owin AS (SELECT o.* FROM current_orders o, tbounds WHERE o.dt BETWEEN lo AND hi),
t AS (SELECT stat_date, channel, account_type, sum(exposure) AS exposure, sum(clicks) AS clicks,
             sum(detail_views) AS detail_views FROM twin GROUP BY 1, 2, 3),
o AS (SELECT dt AS stat_date, channel, account_type, count(*) AS orders, sum(user_pay) AS pay_gmv
      FROM owin GROUP BY 1, 2, 3),
j AS (SELECT t.*, coalesce(o.orders, 0) AS orders, coalesce(o.pay_gmv, 0) AS pay_gmv
      FROM t LEFT JOIN o USING (stat_date, channel, account_type)),
g AS (SELECT channel, account_type, CAST(sum(exposure) AS BIGINT) AS exposure_30d,
             CAST(sum(clicks) AS BIGINT) AS clicks_30d, CAST(sum(detail_views) AS BIGINT) AS detail_views_30d,
             CAST(sum(orders) AS BIGINT) AS orders_30d, CAST(sum(pay_gmv) AS DECIMAL(18,2)) AS pay_gmv_30d
      FROM j GROUP BY 1, 2)
SELECT channel, account_type, exposure_30d, clicks_30d, detail_views_30d, orders_30d, pay_gmv_30d,
       CAST(CASE WHEN CAST(round(exposure_30d * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(clicks_30d * 1) AS HUGEINT)) * sign(CAST(round(exposure_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(clicks_30d * 1) AS HUGEINT) * 10000) + abs(CAST(round(exposure_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(exposure_30d * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS ctr,
       CAST(CASE WHEN CAST(round(clicks_30d * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(detail_views_30d * 1) AS HUGEINT)) * sign(CAST(round(clicks_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(detail_views_30d * 1) AS HUGEINT) * 10000) + abs(CAST(round(clicks_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(clicks_30d * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS detail_per_click,
       CAST(CASE WHEN CAST(round(detail_views_30d * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(orders_30d * 1) AS HUGEINT)) * sign(CAST(round(detail_views_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(orders_30d * 1) AS HUGEINT) * 10000) + abs(CAST(round(detail_views_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(detail_views_30d * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS order_per_detail,
       CAST(CASE WHEN CAST(round(detail_views_30d * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(detail_views_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT) * 10000) + abs(CAST(round(detail_views_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(detail_views_30d * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(detail_views_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT) * 10000) + abs(CAST(round(detail_views_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(detail_views_30d * 1) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS pay_gmv_per_detail,
       CAST(CASE WHEN CAST(round(orders_30d * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(orders_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT) * 10000) + abs(CAST(round(orders_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(orders_30d * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(orders_30d * 1) AS HUGEINT)) * ((2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT) * 10000) + abs(CAST(round(orders_30d * 1) AS HUGEINT))) // (2 * abs(CAST(round(orders_30d * 1) AS HUGEINT)))))) + 5000) // 10000)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS aov
FROM g ORDER BY pay_gmv_30d DESC, channel, account_type
