-- The names of the summary's numeric columns.
SELECT unnest([
    'vendornumber', 'brand', 'purchaseprice', 'actualprice', 'volume',
    'totalpurchasequantity', 'totalpurchasedollars',
    'totalsalesquantity', 'totalsalesdollars', 'totalsalesprice', 'totalexcisetax',
    'freightcost', 'grossprofit', 'profitmargin', 'stockturnover', 'salestopurchaseratio'
]) AS column_name
