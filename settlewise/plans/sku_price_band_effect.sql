-- Thirty-day sales by the SKU's deal-price band and promotion flag.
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
j AS (SELECT o.*, k.deal_price AS sku_deal_price, k.is_activity_sku FROM win o JOIN sku k ON o.sku_id = k.sku_id),
g AS (
    SELECT CASE WHEN sku_deal_price IS NULL THEN NULL WHEN sku_deal_price < 20 THEN '<20'
                WHEN sku_deal_price < 50 THEN '20-49' WHEN sku_deal_price < 100 THEN '50-99' ELSE '>=100' END
               AS deal_price_band,
           is_activity_sku, CAST(count(DISTINCT sku_id) AS BIGINT) AS sku_cnt, CAST(count(*) AS BIGINT) AS orders_30d,
           CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv_30d, CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS w,
           CAST(sum(refund_amount) AS DECIMAL(18,2)) AS r
    FROM j GROUP BY 1, 2
)
SELECT deal_price_band, is_activity_sku, sku_cnt, orders_30d, pay_gmv_30d,
       CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(w * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(w * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(w * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(w * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate_30d, CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(r * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(r * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(r * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(r * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS refund_rate_amount_30d
FROM g ORDER BY pay_gmv_30d DESC, deal_price_band, is_activity_sku NULLS FIRST
