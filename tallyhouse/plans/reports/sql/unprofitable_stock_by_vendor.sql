-- uses: vendor_summary, profitable_summary
SELECT vendornumber,
    CASE WHEN totalsalesquantity > 0 THEN 'no_profit' ELSE 'never_sold' END AS stock_state,
    count(DISTINCT brand) AS brand_count,
    sum(totalpurchasedollars)::DECIMAL(18, 2) AS totalpurchasedollars,
    sum(grossprofit)::DECIMAL(18, 2) AS grossprofit,
    sum((totalpurchasequantity - totalsalesquantity) * purchaseprice)::DECIMAL(18, 2)
        AS unsold_capital
FROM (SELECT * FROM vendor_summary EXCEPT ALL SELECT * FROM profitable_summary)
GROUP BY ALL
