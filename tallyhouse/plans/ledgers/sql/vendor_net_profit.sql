-- uses: vendor_postings
WITH sums AS (
    SELECT vendornumber,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spend,
        coalesce(sum(excise), 0)::DECIMAL(18, 2) AS excise,
        coalesce(sum(freight), 0)::DECIMAL(18, 2) AS freight
    FROM vendor_postings
    GROUP BY ALL
), profits AS (
    SELECT *,
        (revenue - spend - excise - freight)::DECIMAL(18, 2) AS net_profit,
        20000 * (net_profit * 100)::HUGEINT // nullif((revenue * 100)::HUGEINT, 0) AS halves
    FROM sums
)
SELECT * EXCLUDE (halves),
    (coalesce(halves + sign(halves), 0) // 2 * 0.01)::DECIMAL(18, 2) AS net_margin
FROM profits
