-- uses: top_vendor_scorecard
SELECT place, vendorname, totalsalesdollars, sales_label FROM top_vendor_scorecard
