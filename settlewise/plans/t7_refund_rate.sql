-- Orders refunded unredeemed within seven days of payment, per pay date and channel.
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
marked AS (
    SELECT *, refund_time IS NOT NULL AND writeoff_time IS NULL AND CAST(refund_time AS DATE) - dt <= 7 AS early FROM current_orders
)
SELECT dt, channel, count(*) AS orders, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv,
       count(*) FILTER (WHERE early) AS t7_refund_orders,
       CAST(coalesce(sum(refund_amount) FILTER (WHERE early), 0) AS DECIMAL(18,2)) AS t7_refund_amount,
       CAST(CAST((2 * count(*) FILTER (WHERE early) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS t7_refund_rate
FROM marked
WHERE dt <= (SELECT max(dt) - 7 FROM marked)
GROUP BY dt, channel
ORDER BY dt, channel
