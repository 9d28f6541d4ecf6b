-- Posted statements: the latest posting of each shop-day, nulls as 0.
WITH posted AS (
    SELECT stat_date, shop_id,
           coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
           coalesce(refund_amount, 0) AS refund_amount, coalesce(commission, 0) AS commission,
           coalesce(payment_fee, 0) AS payment_fee, coalesce(rebate_amount, 0) AS rebate_amount,
           coalesce(settlement_amount, 0) AS settlement_amount,
           coalesce(writeoff_rate, 0) AS writeoff_rate, coalesce(refund_rate, 0) AS refund_rate
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
)
SELECT stat_date, shop_id,
       CAST(pay_gmv AS DECIMAL(14,2)) AS pay_gmv, CAST(writeoff_gmv AS DECIMAL(14,2)) AS writeoff_gmv,
       CAST(refund_amount AS DECIMAL(14,2)) AS refund_amount, CAST(commission AS DECIMAL(14,2)) AS commission,
       CAST(payment_fee AS DECIMAL(14,2)) AS payment_fee, CAST(rebate_amount AS DECIMAL(14,2)) AS rebate_amount,
       CAST(settlement_amount AS DECIMAL(14,2)) AS settlement_amount,
       CAST(writeoff_rate AS DECIMAL(5,4)) AS writeoff_rate, CAST(refund_rate AS DECIMAL(5,4)) AS refund_rate
FROM posted
