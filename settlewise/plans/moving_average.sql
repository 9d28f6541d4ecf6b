-- Seven-row moving average of daily paid money per shop.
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
d AS (SELECT shop_id, dt AS stat_date, CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv FROM current_orders GROUP BY 1, 2)
SELECT shop_id, stat_date, pay_gmv, avg(pay_gmv) OVER (PARTITION BY shop_id ORDER BY stat_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pay_gmv_ma7 FROM d
