-- SKU dimension: category, name and subsidy cap filled from the owning shop and list price.
SELECT k.sku_id, k.shop_id,
       coalesce(k.sku_name, CASE WHEN s.biz_type IS NULL AND k.sku_type IS NULL THEN NULL
                                 ELSE concat_ws('', s.biz_type, k.sku_type) END) AS sku_name,
       k.sku_type,
       coalesce(k.category, s.biz_type) AS category,
       k.original_price, k.deal_price, k.exclusive_flag, k.lowest_price_flag, k.is_activity_sku,
       CAST(coalesce(k.platform_subsidy_cap, round(k.original_price * 0.10, 2)) AS DECIMAL(10,2)) AS platform_subsidy_cap,
       k.merchant_discount_rate
FROM sku k LEFT JOIN shop s ON k.shop_id = s.shop_id
