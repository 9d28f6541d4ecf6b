-- Shop dimension with display names and agreement terms only under an agreement.
WITH shops AS (
    SELECT shop_id,
           coalesce(shop_name, district || biz_type || '店_' || CAST(shop_id AS VARCHAR)) AS shop_name,
           district, biz_type, avg_price, is_chain, has_agreement,
           CASE WHEN has_agreement = 1 THEN agreement_target END AS agreement_target,
           CASE WHEN has_agreement = 1 THEN agreement_rebate_rate END AS agreement_rebate_rate
    FROM shop
)
SELECT * FROM shops
