-- uses: profitable_summary
SELECT column_name, category, count(*) AS row_count
FROM (UNPIVOT profitable_summary ON vendorname, description INTO NAME column_name VALUE category)
GROUP BY ALL
