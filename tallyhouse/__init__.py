"""Vendor and inventory analytics on Apache Spark.

Raw purchases, prices, sales and invoices are loaded from CSV and aggregated into a summary by
vendor and product for analysis. The packages build on each other in this order:

- ``functions``: column expressions for text parsing, money arithmetic, labels and Student's t.
- ``operators``: domain-independent DataFrame operators, such as exact quantiles and ranking.
- ``sources``: CSV files, databases and the warehouse that holds the stored tables.
- ``plans``: batch jobs and reports.
- ``streaming``: jobs that incrementally update stored tables as rows arrive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the library's code with each task, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
