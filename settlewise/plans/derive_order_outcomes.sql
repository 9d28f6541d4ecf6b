-- Outcome columns that follow from the redemption and refund times.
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
)
SELECT order_id,
       CAST(CASE WHEN writeoff_time IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS writeoff_status,
       CAST(CASE WHEN writeoff_time IS NOT NULL THEN user_pay ELSE 0 END AS DECIMAL(10,2)) AS writeoff_gmv,
       CAST(CASE WHEN refund_time IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS refund_status,
       CAST(CASE WHEN refund_time IS NOT NULL THEN user_pay ELSE 0 END AS DECIMAL(10,2)) AS refund_amount,
       CASE WHEN refund_time IS NOT NULL AND refund_reason IS NOT NULL THEN refund_reason
            WHEN refund_time IS NOT NULL AND writeoff_time IS NULL THEN '未到店自动退款' END AS refund_reason
FROM current_orders
