-- uses: profitable_summary
SELECT *, row_number() OVER (ORDER BY totalsalesdollars DESC, description) - 1 AS sales_rank
FROM (
    SELECT description,
        sum(totalsalesdollars)::DECIMAL(18, 2) AS totalsalesdollars,
        (sum(profitmargin) * 100)::BIGINT / (count(*) * 100) AS profitmargin
    FROM profitable_summary
    WHERE description IS NOT NULL
    GROUP BY ALL
)
