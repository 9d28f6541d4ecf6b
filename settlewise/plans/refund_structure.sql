-- Daily refunds per channel and stored redemption status, with a moving average of the rate.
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
daily AS (
    SELECT dt, channel, writeoff_status,
           CASE WHEN writeoff_status = 1 THEN 'after_writeoff' ELSE 'before_writeoff' END AS refund_stage,
           CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv,
           CAST(coalesce(sum(CASE WHEN refund_status = 1 THEN refund_amount END), 0) AS DECIMAL(18,2)) AS refund_amount,
           count(*) AS pay_orders, count(*) FILTER (WHERE refund_status = 1) AS refund_orders
    FROM current_orders GROUP BY 1, 2, 3
),
rated AS (SELECT *, CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(refund_amount * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(refund_amount * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS refund_rate FROM daily)
SELECT dt, channel, refund_stage, pay_gmv, refund_amount, refund_rate, pay_orders, refund_orders,
       avg(refund_rate) OVER (PARTITION BY channel, writeoff_status ORDER BY dt
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS refund_rate_ma7
FROM rated ORDER BY dt, channel, refund_stage
