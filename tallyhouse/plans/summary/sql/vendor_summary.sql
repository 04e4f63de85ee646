-- Quotients are taken in whole cents, since DuckDB divides decimals as doubles. Division cuts
-- towards zero, so t = 200 * n // d and then (t + sign(t)) // 2 rounds to hundredths, half away.
-- uses: purchase_totals, sales_totals, freight_by_vendor
WITH joined AS (
    SELECT bought.*,
        coalesce(totalsalesquantity, 0) AS totalsalesquantity,
        coalesce(totalsalesdollars, 0) AS totalsalesdollars,
        totalsalesprice,
        totalexcisetax,
        freightcost
    FROM purchase_totals AS bought
    LEFT JOIN sales_totals USING (vendornumber, brand)
    LEFT JOIN freight_by_vendor USING (vendornumber)
), halves AS (
    SELECT *,
        (totalsalesdollars::DECIMAL(30, 2) * 100)::HUGEINT AS revenue,
        (totalpurchasedollars::DECIMAL(30, 2) * 100)::HUGEINT AS spend,
        20000 * (revenue - spend) // nullif(revenue, 0) AS margin,
        200 * totalsalesquantity::HUGEINT // nullif(totalpurchasequantity, 0) AS turnover,
        200 * revenue // nullif(spend, 0) AS payback
    FROM joined
)
SELECT vendornumber, vendorname, brand, description, purchaseprice,
    coalesce(actualprice, 0) AS actualprice,
    coalesce(volume, 0) AS volume,
    coalesce(totalpurchasequantity, 0) AS totalpurchasequantity,
    coalesce(totalpurchasedollars, 0) AS totalpurchasedollars,
    totalsalesquantity,
    totalsalesdollars,
    coalesce(totalsalesprice, 0) AS totalsalesprice,
    coalesce(totalexcisetax, 0) AS totalexcisetax,
    coalesce(freightcost, 0) AS freightcost,
    (coalesce(revenue - spend, 0) * 0.01)::DECIMAL(18, 2) AS grossprofit,
    (coalesce(margin + sign(margin), 0) // 2 * 0.01)::DECIMAL(18, 2) AS profitmargin,
    (coalesce(turnover + sign(turnover), 0) // 2 * 0.01)::DECIMAL(18, 2) AS stockturnover,
    (coalesce(payback + sign(payback), 0) // 2 * 0.01)::DECIMAL(18, 2) AS salestopurchaseratio
FROM halves
