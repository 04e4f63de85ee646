-- uses: profitable_summary
SELECT vendorname,
    row_number() OVER (PARTITION BY vendorname ORDER BY sales DESC, description)::INTEGER AS place,
    description,
    sales::DECIMAL(18, 2) AS totalsalesdollars,
    sales::DOUBLE * 100 / sum(sales) OVER (PARTITION BY vendorname) AS vendor_share_pct
FROM (
    SELECT vendorname, description, sum(totalsalesdollars) AS sales
    FROM profitable_summary
    WHERE vendorname IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
