-- uses: order_size_classes
SELECT order_size, size_rank, count(brand) AS row_count, avg(unit_purchase_price) AS mean_unit_price
FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3)) AS sizes (order_size, size_rank)
LEFT JOIN order_size_classes USING (order_size)
GROUP BY ALL
