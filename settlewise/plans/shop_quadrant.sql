-- Shops split at the cross-shop medians of 30-day paid money and redemption rate.
WITH posted AS (
    SELECT stat_date, shop_id,
           coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
           coalesce(refund_amount, 0) AS refund_amount, coalesce(commission, 0) AS commission,
           coalesce(payment_fee, 0) AS payment_fee, coalesce(rebate_amount, 0) AS rebate_amount,
           coalesce(settlement_amount, 0) AS settlement_amount,
           coalesce(writeoff_rate, 0) AS writeoff_rate, coalesce(refund_rate, 0) AS refund_rate
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
),
shops AS (
    SELECT shop_id,
           coalesce(shop_name, district || biz_type || '店_' || CAST(shop_id AS VARCHAR)) AS shop_name,
           district, biz_type, avg_price, is_chain, has_agreement,
           CASE WHEN has_agreement = 1 THEN agreement_target END AS agreement_target,
           CASE WHEN has_agreement = 1 THEN agreement_rebate_rate END AS agreement_rebate_rate
    FROM shop
),
bounds AS (SELECT max(stat_date) - 29 AS lo, max(stat_date) AS hi FROM posted),
per_shop AS (
    SELECT shop_id,
           CAST(sum(pay_gmv) AS DECIMAL(18,2)) AS pay_gmv_30d,
           CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv_30d,
           CAST(sum(refund_amount) AS DECIMAL(18,2)) AS refund_amount_30d,
           CAST(sum(commission) AS DECIMAL(18,2)) AS commission_30d,
           CAST(sum(payment_fee) AS DECIMAL(18,2)) AS payment_fee_30d,
           CAST(sum(rebate_amount) AS DECIMAL(18,2)) AS rebate_amount_30d,
           CAST(sum(settlement_amount) AS DECIMAL(18,2)) AS settlement_amount_30d
    FROM posted, bounds WHERE stat_date BETWEEN lo AND hi GROUP BY shop_id
),
rated AS (SELECT *, (sign(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))))) AS r6,
                 CAST(round(pay_gmv_30d * 100) AS HUGEINT) AS g2 FROM per_shop),
rated2 AS (SELECT * EXCLUDE (r6), CASE WHEN g2 = 0 THEN NULL ELSE r6 END AS r6 FROM rated),
med AS (SELECT median(g2) AS m_g2, median(r6) AS m_r6 FROM rated2),
scored AS (
    SELECT r.*, m.*,
           r.g2 >= m.m_g2 AS gmv_high,
           coalesce(r.r6 >= m.m_r6, false) AS rate_high
    FROM rated2 r, med m
),
labelled AS (
    SELECT *,
           CASE WHEN gmv_high AND rate_high THEN 1 WHEN gmv_high THEN 2 WHEN rate_high THEN 3 ELSE 4 END AS quadrant_no
    FROM scored
),
joined AS (
    SELECT l.*, s.shop_name, s.district, s.biz_type, s.is_chain, s.has_agreement FROM labelled l JOIN shops s ON l.shop_id = s.shop_id
)
SELECT shop_id, shop_name, district, biz_type, is_chain, has_agreement,
       pay_gmv_30d, writeoff_gmv_30d,
       CAST(CAST((sign(r6) * ((abs(r6) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS writeoff_rate_30d,
       refund_amount_30d, settlement_amount_30d, commission_30d, payment_fee_30d, rebate_amount_30d,
       CAST(CAST(round(m_g2 * 10) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(20,6)) AS pay_gmv_30d_median,
       CAST(CAST((sign(CAST(round(m_r6 * 10) AS HUGEINT)) * ((abs(CAST(round(m_r6 * 10) AS HUGEINT)) + 500) // 1000)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS writeoff_rate_30d_median,
       CASE quadrant_no WHEN 1 THEN 'Q1 高GMV·高核销（核心优质）' WHEN 2 THEN 'Q2 高GMV·低核销（履约短板）'
                        WHEN 3 THEN 'Q3 低GMV·高核销（增长潜力）' ELSE 'Q4 低GMV·低核销（治理/淘汰）' END AS quadrant,
       CAST(dense_rank() OVER (ORDER BY quadrant_no, pay_gmv_30d DESC) AS BIGINT) AS priority_rank
FROM joined
ORDER BY quadrant_no, pay_gmv_30d DESC, writeoff_rate_30d DESC NULLS LAST, shop_id
