-- Every audit rule with its violation count.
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
    SELECT dt AS stat_date, shop_id,
           CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv,
           CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv,
           CAST(sum(refund_amount) AS DECIMAL(18,2)) AS refund_amount
    FROM current_orders GROUP BY 1, 2
),
running AS (
    SELECT d.*, s.agreement_target AS target, s.agreement_rebate_rate AS rebate_rate,
           CAST(sum(d.writeoff_gmv) OVER (PARTITION BY d.shop_id ORDER BY d.stat_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cum_writeoff
    FROM daily d LEFT JOIN shops s ON d.shop_id = s.shop_id AND s.has_agreement = 1
),
crossing AS (
    SELECT *, min(CASE WHEN rebate_rate IS NOT NULL AND target > 0 AND cum_writeoff >= target THEN stat_date END)
                  OVER (PARTITION BY shop_id) AS first_day
    FROM running
),
parts AS (
    SELECT stat_date, shop_id, pay_gmv, writeoff_gmv, refund_amount, cum_writeoff, first_day,
           writeoff_gmv * 0.025 AS comm, writeoff_gmv * 0.006 AS fee,
           CASE WHEN stat_date = first_day THEN cum_writeoff * 0.025 * rebate_rate ELSE 0 END AS rebate
    FROM crossing
),
metric AS (
    SELECT stat_date, shop_id, pay_gmv, writeoff_gmv, refund_amount,
           CAST(round(comm, 2) AS DECIMAL(18,2)) AS commission,
           CAST(round(fee, 2) AS DECIMAL(18,2)) AS payment_fee,
           CAST(round(rebate, 2) AS DECIMAL(18,2)) AS rebate_amount,
           CAST(round(writeoff_gmv - comm - fee - refund_amount + rebate, 2) AS DECIMAL(18,2)) AS settlement_amount,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(writeoff_gmv * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(refund_amount * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(refund_amount * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS refund_rate,
           cum_writeoff, first_day
    FROM parts
),
posted AS (
    SELECT stat_date, shop_id,
           coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
           coalesce(refund_amount, 0) AS refund_amount, coalesce(commission, 0) AS commission,
           coalesce(payment_fee, 0) AS payment_fee, coalesce(rebate_amount, 0) AS rebate_amount,
           coalesce(settlement_amount, 0) AS settlement_amount,
           coalesce(writeoff_rate, 0) AS writeoff_rate, coalesce(refund_rate, 0) AS refund_rate
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
),
both_sides AS (
    SELECT m.stat_date AS d_date, p.stat_date AS p_date, m.pay_gmv AS d_pay, p.pay_gmv AS p_pay,
           m.writeoff_gmv AS d_wo, p.writeoff_gmv AS p_wo, m.refund_amount AS d_rf, p.refund_amount AS p_rf
    FROM metric m FULL OUTER JOIN posted p ON m.stat_date = p.stat_date AND m.shop_id = p.shop_id
),
reconcile AS (
    SELECT 'shop_metric' AS "table", 'missing_posting' AS rule, CAST(count(*) FILTER (WHERE p_date IS NULL) AS BIGINT) AS violations FROM both_sides
    UNION ALL SELECT 'shop_metric', 'missing_orders', CAST(count(*) FILTER (WHERE d_date IS NULL) AS BIGINT) FROM both_sides
    UNION ALL SELECT 'shop_metric', 'pay_gmv_diff', CAST(count(*) FILTER (WHERE d_date IS NOT NULL AND p_date IS NOT NULL AND d_pay <> p_pay) AS BIGINT) FROM both_sides
    UNION ALL SELECT 'shop_metric', 'writeoff_gmv_diff', CAST(count(*) FILTER (WHERE d_date IS NOT NULL AND p_date IS NOT NULL AND d_wo <> p_wo) AS BIGINT) FROM both_sides
    UNION ALL SELECT 'shop_metric', 'refund_amount_diff', CAST(count(*) FILTER (WHERE d_date IS NOT NULL AND p_date IS NOT NULL AND d_rf <> p_rf) AS BIGINT) FROM both_sides
    UNION ALL SELECT 'shop_metric', 'settlement_identity',
           CAST(count(*) FILTER (WHERE abs(settlement_amount - (writeoff_gmv - commission - payment_fee - refund_amount + rebate_amount)) > 0.02) AS BIGINT)
    FROM posted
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
),
pk AS (SELECT 'shop' AS "table", 'pk_shop_id' AS rule, CAST(coalesce(sum(CASE WHEN shop_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT) AS violations
FROM (SELECT shop_id, count(*) AS n FROM shop GROUP BY 1)
UNION ALL
SELECT 'sku', 'pk_sku_id', CAST(coalesce(sum(CASE WHEN sku_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT sku_id, count(*) AS n FROM sku GROUP BY 1)
UNION ALL
SELECT 'voucher_order', 'pk_order_id', CAST(coalesce(sum(CASE WHEN order_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT order_id, count(*) AS n FROM voucher_order GROUP BY 1)
UNION ALL
SELECT 'traffic_log', 'pk_log_id', CAST(coalesce(sum(CASE WHEN log_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT log_id, count(*) AS n FROM traffic_log GROUP BY 1)
UNION ALL
SELECT 'shop_metric', 'pk_stat_date_shop_id',
       CAST(coalesce(sum(CASE WHEN stat_date IS NULL OR shop_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT stat_date, shop_id, count(*) AS n FROM shop_metric GROUP BY 1, 2)),
fk AS (SELECT 'sku' AS "table", 'fk_sku_shop' AS rule,
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'voucher_order', 'fk_order_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM voucher_order
UNION ALL
SELECT 'voucher_order', 'fk_order_sku',
       CAST(count(*) FILTER (WHERE sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM sku WHERE sku_id IS NOT NULL)) AS BIGINT) FROM voucher_order
UNION ALL
SELECT 'traffic_log', 'fk_traffic_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM traffic_log
UNION ALL
SELECT 'shop_metric', 'fk_metric_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM shop_metric),
cols AS (SELECT 'shop' AS "table", 'shop_name not_null' AS rule, CAST(count(*) FILTER (WHERE shop_name IS NULL) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'shop_name max_len' AS rule, CAST(count(*) FILTER (WHERE length(shop_name) > 255) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'district max_len' AS rule, CAST(count(*) FILTER (WHERE length(district) > 50) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'biz_type max_len' AS rule, CAST(count(*) FILTER (WHERE length(biz_type) > 100) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'sku' AS "table", 'sku_name not_null' AS rule, CAST(count(*) FILTER (WHERE sku_name IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'sku_type not_null' AS rule, CAST(count(*) FILTER (WHERE sku_type IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'category not_null' AS rule, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'sku_name max_len' AS rule, CAST(count(*) FILTER (WHERE length(sku_name) > 255) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'voucher_order' AS "table", 'quantity not_null' AS rule, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'refund_reason max_len' AS rule, CAST(count(*) FILTER (WHERE length(refund_reason) > 255) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'channel domain' AS rule, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('search', 'short_video', 'live')) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'account_type domain' AS rule, CAST(count(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('koc_creator', 'agency_official', 'merchant_self')) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'creator_level domain' AS rule, CAST(count(*) FILTER (WHERE creator_level IS NOT NULL AND creator_level NOT BETWEEN 1 AND 8) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'traffic_log' AS "table", 'channel domain' AS rule, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('search', 'short_video', 'live')) AS BIGINT) AS violations FROM traffic_log
UNION ALL
SELECT 'traffic_log' AS "table", 'account_type domain' AS rule, CAST(count(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('koc_creator', 'agency_official', 'merchant_self')) AS BIGINT) AS violations FROM traffic_log
UNION ALL
SELECT 'traffic_log' AS "table", 'creator_level domain' AS rule, CAST(count(*) FILTER (WHERE creator_level IS NOT NULL AND creator_level NOT BETWEEN 1 AND 8) AS BIGINT) AS violations FROM traffic_log),
aud AS (SELECT 'voucher_order' AS "table", 'price_split' AS rule, CAST(count(*) FILTER (WHERE price_split) AS BIGINT) AS violations FROM rules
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
SELECT 'voucher_order' AS "table", 'account_channel' AS rule, CAST(count(*) FILTER (WHERE account_channel) AS BIGINT) AS violations FROM rules)
SELECT 'audit_primary_keys' AS audit, * FROM pk
UNION ALL SELECT 'audit_foreign_keys', * FROM fk
UNION ALL SELECT 'audit_columns', * FROM cols
UNION ALL SELECT 'audit_orders', * FROM aud
UNION ALL SELECT 'reconcile_settlement', * FROM reconcile
