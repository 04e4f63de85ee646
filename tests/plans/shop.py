"""A small synthetic shop dataset that covers every summary rule, with its expected output."""

import csv
import io
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.raw import RAW_TABLES
from tests.helpers import make_raw_df, write_file

FILES = {
    "purchases": """\
VendorNumber,VendorName,Brand,Description,PurchasePrice,Quantity,Dollars
1," Acme ",10,Gin,5.00,10,50.00
1,Acme,10,Gin,5.00,20,100.00
1,Acme,10,Gin,4.00,5,20.00
1,Acme,20,Rum,8.00,4,32.00
2,Bolt,30,Ale,2.00,3,6.00
2,Bolt,40,Rye,3.00,x,x
2,Bolt,50,Port,1.00,0,0.00
2,Bolt,10,Gin,0.004,9,0.04
2,Bolt,010,Gin,5.00,1,5.00
2,Bolt,99,Sake,5.00,1,5.00
n/a,Ghost,10,Gin,5.00,1,5.00
""",
    "purchase_prices": """\
Brand,Price,Volume
10,9.00,750
20,12.00,162.5
30,4.00,330
30,4.00,330
40,6.00,Unknown
50,2.00,500
""",
    "sales": """\
VendorNo,Brand,SalesQuantity,SalesDollars,SalesPrice,ExciseTax
1,10,15,135.00,9.00,1.005
1,010,10,90.00,9.00,1.005
2,30,6,10.00,4.00,0.10
2,40,2,12.00,6.00,0.20
2,50,1,2.00,2.00,0.05
3,10,1,9.00,9.00,0.10
""",
    "vendor_invoice": """\
VendorNumber,Freight
1,3.00
1,4.50
1,bad
x,9.00
""",
}

# Edge cases: Gin's sales are duplicated across two purchase prices, Rum has no sales, Ale has a
# duplicate price row, Rye has an unparseable purchase amount, and Port has zero denominators.
_EXPECTED_SUMMARY_CSV = """\
1,Acme,10,Gin,5.00,9.00,750,30,150.00,25,225.00,18.00,2.02,7.50,75.00,33.33,0.83,1.50
1,Acme,20,Rum,8.00,12.00,0,4,32.00,0,0.00,0.00,0.00,7.50,-32.00,0.00,0.00,0.00
1,Acme,10,Gin,4.00,9.00,750,5,20.00,25,225.00,18.00,2.02,7.50,205.00,91.11,5.00,11.25
2,Bolt,30,Ale,2.00,4.00,330,6,12.00,6,10.00,4.00,0.10,0.00,-2.00,-20.00,1.00,0.83
2,Bolt,40,Rye,3.00,6.00,0,0,0.00,2,12.00,6.00,0.20,0.00,0.00,0.00,0.00,0.00
2,Bolt,50,Port,1.00,2.00,500,0,0.00,1,2.00,2.00,0.05,0.00,2.00,100.00,0.00,0.00
"""
EXPECTED_SUMMARY = [
    tuple(value if value.isalpha() else Decimal(value) for value in line.split(","))
    for line in _EXPECTED_SUMMARY_CSV.splitlines()
]


def records(stem: str) -> list[list[str]]:
    """Return the rows of a sample CSV file, excluding the header."""
    return list(csv.reader(io.StringIO(FILES[stem])))[1:]


def raw_tables(spark: SparkSession) -> list[DataFrame]:
    """Return the raw purchases, prices, sales and invoices DataFrames."""
    return [make_raw_df(spark, table, records(table.file_stem)) for table in RAW_TABLES]


def write_files(output_dir: Path) -> str:
    """Write the four CSV files and return the output directory path."""
    for stem, text in FILES.items():
        write_file(output_dir / f"{stem}.csv", text)
    return str(output_dir)
