-- Business-rule violations of current orders.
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
rules AS (
    SELECT o.order_id,
           coalesce(o.user_pay <> greatest(0.01, o.deal_price * o.quantity - o.merchant_discount - o.platform_subsidy), false) AS price_split,
           coalesce((o.writeoff_status = 1), false) <> (o.writeoff_time IS NOT NULL) AS writeoff_flag,
           coalesce((o.refund_status = 1), false) <> (o.refund_time IS NOT NULL) AS refund_flag,
           coalesce(CASE WHEN o.writeoff_status = 1 THEN o.writeoff_gmv <> o.user_pay ELSE o.writeoff_gmv <> 0 END, false) AS writeoff_amount,
           coalesce(o.refund_amount > o.user_pay OR CASE WHEN o.refund_status = 1 THEN o.refund_amount <= 0 ELSE o.refund_amount <> 0 END, false) AS refund_amount,
           coalesce(o.writeoff_time < o.pay_time OR o.refund_time < o.pay_time, false) AS before_pay,
           coalesce(k.shop_id IS NOT NULL AND k.shop_id <> o.shop_id, false) AS sku_shop,
           NOT coalesce((o.channel, o.account_type) IN (('search', 'merchant_self'), ('short_video', 'koc_creator'),
                                                        ('live', 'agency_official'), ('live', 'merchant_self')), false) AS account_channel,
           o.shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL) OR o.shop_id IS NULL AS unknown_shop,
           o.sku_id NOT IN (SELECT sku_id FROM sku WHERE sku_id IS NOT NULL) OR o.sku_id IS NULL AS unknown_sku
    FROM current_orders o LEFT JOIN sku k ON o.sku_id = k.sku_id
)
SELECT 'voucher_order' AS "table", 'price_split' AS rule, CAST(count(*) FILTER (WHERE price_split) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'writeoff_flag' AS rule, CAST(count(*) FILTER (WHERE writeoff_flag) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'refund_flag' AS rule, CAST(count(*) FILTER (WHERE refund_flag) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'writeoff_amount' AS rule, CAST(count(*) FILTER (WHERE writeoff_amount) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'refund_amount' AS rule, CAST(count(*) FILTER (WHERE refund_amount) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'before_pay' AS rule, CAST(count(*) FILTER (WHERE before_pay) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'sku_shop' AS rule, CAST(count(*) FILTER (WHERE sku_shop) AS BIGINT) AS violations FROM rules
UNION ALL
SELECT 'voucher_order' AS "table", 'account_channel' AS rule, CAST(count(*) FILTER (WHERE account_channel) AS BIGINT) AS violations FROM rules
