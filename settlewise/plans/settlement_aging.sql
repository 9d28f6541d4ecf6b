-- Posted settlement money of each shop by days since the pay date.
WITH posted AS (
    SELECT stat_date, shop_id, coalesce(settlement_amount, 0) AS amount
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
),
aged AS (SELECT *, (SELECT max(stat_date) FROM posted) - stat_date AS age FROM posted)
SELECT shop_id,
       CAST(coalesce(sum(amount) FILTER (WHERE age <= 7), 0) AS DECIMAL(18,2)) AS settlement_0_7d,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 8 AND 15), 0) AS DECIMAL(18,2)) AS settlement_8_15d,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 16 AND 30), 0) AS DECIMAL(18,2)) AS settlement_16_30d,
       CAST(coalesce(sum(amount) FILTER (WHERE age > 30), 0) AS DECIMAL(18,2)) AS settlement_over_30d,
       CAST(sum(amount) AS DECIMAL(18,2)) AS settlement_total
FROM aged
GROUP BY shop_id
ORDER BY shop_id
