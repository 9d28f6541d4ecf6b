-- Every exported version of each order with the time in which it was the current one.
WITH versions AS (
    SELECT DISTINCT order_id, created_at, shop_id, sku_id, user_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           creator_level, original_price, deal_price, coalesce(quantity, 1) AS quantity,
           coalesce(merchant_discount, 0::DECIMAL(10,2)) AS merchant_discount,
           coalesce(platform_subsidy, 0::DECIMAL(10,2)) AS platform_subsidy,
           user_pay, pay_time, writeoff_status, writeoff_time,
           coalesce(writeoff_gmv, 0::DECIMAL(10,2)) AS writeoff_gmv,
           refund_status, refund_time,
           coalesce(refund_amount, 0::DECIMAL(10,2)) AS refund_amount, refund_reason
    FROM voucher_order
)
SELECT order_id,
       CAST(row_number() OVER by_time AS INTEGER) AS version,
       created_at AS valid_from,
       lead(created_at) OVER by_time AS valid_to,
       lead(created_at) OVER by_time IS NULL AS is_current,
       * EXCLUDE (order_id, created_at)
FROM versions
WINDOW by_time AS (PARTITION BY order_id ORDER BY created_at)
