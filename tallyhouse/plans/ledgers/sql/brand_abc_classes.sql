-- uses: valid_sales
SELECT row_number() OVER largest_first AS place, brand, revenue,
    sum(revenue) OVER largest_first::DECIMAL(18, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT brand, sum(salesdollars)::DECIMAL(18, 2) AS revenue FROM valid_sales GROUP BY ALL)
WHERE revenue > 0
WINDOW largest_first AS (ORDER BY revenue DESC, brand)
