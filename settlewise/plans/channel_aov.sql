-- Daily paid and redeemed order value per channel with seven-row moving averages.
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
    SELECT dt, channel, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv, count(*) AS pay_orders,
           CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv,
           count(*) FILTER (WHERE writeoff_status = 1) AS writeoff_orders
    FROM current_orders GROUP BY 1, 2
),
rated AS (
    SELECT *, CAST(CASE WHEN CAST(round(pay_orders * 1) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * sign(CAST(round(pay_orders * 1) AS HUGEINT)) * ((2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_orders * 1) AS HUGEINT))) // (2 * abs(CAST(round(pay_orders * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS pay_aov, CAST(CASE WHEN CAST(round(writeoff_orders * 1) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(writeoff_gmv * 100) AS HUGEINT)) * sign(CAST(round(writeoff_orders * 1) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv * 100) AS HUGEINT) * 10000) + abs(CAST(round(writeoff_orders * 1) AS HUGEINT))) // (2 * abs(CAST(round(writeoff_orders * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS writeoff_aov
    FROM daily
)
SELECT dt, channel, pay_gmv, pay_orders, pay_aov, writeoff_gmv, writeoff_orders, writeoff_aov,
       avg(pay_aov) OVER (PARTITION BY channel ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pay_aov_ma7, avg(writeoff_aov) OVER (PARTITION BY channel ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS writeoff_aov_ma7
FROM rated ORDER BY dt, channel
