-- Paid vouchers still to serve, counted anew for every shop and day.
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
spans AS (
    SELECT *, least(CAST(writeoff_time AS DATE), CAST(refund_time AS DATE)) AS closed FROM current_orders
),
days AS (
    SELECT shop_id, CAST(unnest(generate_series(min(dt), (SELECT max(dt) FROM spans), INTERVAL 1 DAY)) AS DATE) AS stat_date
    FROM spans GROUP BY shop_id
)
SELECT d.shop_id, d.stat_date,
       count(s.order_id) FILTER (WHERE s.dt = d.stat_date) AS new_orders,
       count(s.order_id) FILTER (WHERE s.closed IS NULL OR s.closed > d.stat_date) AS open_orders,
       CAST(coalesce(sum(s.user_pay) FILTER (WHERE s.closed IS NULL OR s.closed > d.stat_date), 0) AS DECIMAL(18,2)) AS open_amount
FROM days d LEFT JOIN spans s ON s.shop_id = d.shop_id AND s.dt <= d.stat_date
GROUP BY d.shop_id, d.stat_date
