-- uses: profitable_summary
WITH sized AS (
    SELECT vendornumber, brand, totalsalesdollars, profitmargin,
        (totalsalesdollars * 100)::DOUBLE AS cents
    FROM profitable_summary
)
SELECT 'top' AS cohort, * EXCLUDE (cents) FROM sized
WHERE cents >= (SELECT quantile_cont(cents, 0.75) FROM sized)
UNION ALL
SELECT 'low', * EXCLUDE (cents) FROM sized
WHERE cents <= (SELECT quantile_cont(cents, 0.25) FROM sized)
