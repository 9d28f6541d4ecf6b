-- Daily paid, redeemed and refunded money per shop with seven-row moving averages.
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
shops AS (
    SELECT shop_id,
           coalesce(shop_name, district || biz_type || '店_' || CAST(shop_id AS VARCHAR)) AS shop_name,
           district, biz_type, avg_price, is_chain, has_agreement,
           CASE WHEN has_agreement = 1 THEN agreement_target END AS agreement_target,
           CASE WHEN has_agreement = 1 THEN agreement_rebate_rate END AS agreement_rebate_rate
    FROM shop
),
daily AS (
    SELECT o.shop_id, s.shop_name, o.dt,
           CAST(sum(o.user_pay) AS DECIMAL(18,2)) AS pay_gmv,
           CAST(sum(o.writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv,
           CAST(coalesce(sum(CASE WHEN o.refund_status = 1 THEN o.refund_amount END), 0) AS DECIMAL(18,2)) AS refund_amount,
           count(*) AS pay_orders,
           count(*) FILTER (WHERE o.writeoff_status = 1) AS writeoff_orders,
           count(*) FILTER (WHERE o.refund_status = 1) AS refund_orders
    FROM current_orders o JOIN shops s ON o.shop_id = s.shop_id
    GROUP BY 1, 2, 3
),
rated AS (
    SELECT *, CAST(pay_gmv - refund_amount AS DECIMAL(18,2)) AS net_gmv,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(writeoff_gmv * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS writeoff_rate,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(refund_amount * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(refund_amount * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS refund_rate
    FROM daily
)
SELECT shop_id, shop_name, dt, pay_gmv, writeoff_gmv, refund_amount, net_gmv, writeoff_rate, refund_rate,
       pay_orders, writeoff_orders, refund_orders,
       avg(pay_gmv) OVER (PARTITION BY shop_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pay_gmv_ma7, avg(writeoff_gmv) OVER (PARTITION BY shop_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS writeoff_gmv_ma7, avg(refund_amount) OVER (PARTITION BY shop_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS refund_amount_ma7,
       avg(writeoff_rate) OVER (PARTITION BY shop_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS writeoff_rate_ma7, avg(refund_rate) OVER (PARTITION BY shop_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS refund_rate_ma7
FROM rated
ORDER BY shop_id, dt
