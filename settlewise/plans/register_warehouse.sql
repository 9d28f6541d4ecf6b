-- Rows of each registered view.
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
posted AS (
    SELECT stat_date, shop_id,
           coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
           coalesce(refund_amount, 0) AS refund_amount, coalesce(commission, 0) AS commission,
           coalesce(payment_fee, 0) AS payment_fee, coalesce(rebate_amount, 0) AS rebate_amount,
           coalesce(settlement_amount, 0) AS settlement_amount,
           coalesce(writeoff_rate, 0) AS writeoff_rate, coalesce(refund_rate, 0) AS refund_rate
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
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
)
SELECT 'wh_shop' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM shop
UNION ALL SELECT 'wh_sku', CAST(count(*) AS BIGINT) FROM sku
UNION ALL SELECT 'wh_order', CAST(count(*) AS BIGINT) FROM current_orders
UNION ALL SELECT 'wh_traffic_daily', CAST(count(*) AS BIGINT) FROM traffic
UNION ALL SELECT 'wh_shop_metric_posted', CAST(count(*) AS BIGINT) FROM posted
