-- Open vouchers per shop as of the latest pay date.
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
a AS (SELECT max(dt) AS anchor FROM current_orders)
SELECT shop_id, CAST(count(*) AS BIGINT) AS open_orders, CAST(sum(user_pay) AS DECIMAL(18,2)) AS open_amount,
       min(dt) AS oldest_open_dt, CAST(count(*) FILTER (WHERE dt <= anchor - 15) AS BIGINT) AS open_over_15d
FROM current_orders, a WHERE writeoff_time IS NULL AND refund_time IS NULL GROUP BY shop_id ORDER BY shop_id
