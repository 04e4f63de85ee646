-- uses: profitable_summary
SELECT row_number() OVER (ORDER BY mean_turnover, vendorname)::INTEGER AS place, *
FROM (
    SELECT vendorname,
        (sum(stockturnover) * 100)::BIGINT / (count(*) * 100) AS mean_turnover,
        count(*) AS row_count
    FROM profitable_summary
    WHERE stockturnover < 1 AND vendorname IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
