WITH quartiles AS (
    SELECT product_id,
           list_sort(list(revenue))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(revenue))[(3 * count(*) + 3) // 4] AS upper_quartile,
           3 * (upper_quartile::DECIMAL(30, 2) - lower_quartile) AS margin
    FROM shop_orders
    GROUP BY product_id
)
SELECT order_id, product_id, revenue, lower_quartile, upper_quartile,
       CASE WHEN revenue < lower_quartile THEN 'low' ELSE 'high' END AS direction
FROM shop_orders JOIN quartiles USING (product_id)
WHERE revenue NOT BETWEEN lower_quartile - margin AND upper_quartile + margin
