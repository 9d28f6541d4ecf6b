-- Sale-cycle and boost-weekday tags of every current order.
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
origin AS (SELECT min(dt) AS d0 FROM current_orders)
SELECT order_id, dt, channel,
       ((dt - d0) % 30 + 30) % 30 < 7 AS in_super_sale,
       coalesce((channel = 'short_video' AND isodow(dt) IN (3, 6)) OR (channel = 'live' AND isodow(dt) IN (4, 7)), false) AS is_boost_day
FROM current_orders, origin
