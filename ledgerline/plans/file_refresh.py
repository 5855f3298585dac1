"""The sales refresh from source files: customer workbooks, product CSV lines and order feed files.

Files come as they were delivered. What can't be read is set aside in quality
tables with its file and position, and never stops the run; everything else goes
through the same layers as in :mod:`ledgerline.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.names import normalize_columns
from ledgerline.plans.lakehouse import QUALITY
from ledgerline.plans.refresh import build_from_bronze, store_bronze
from ledgerline.plans.sinks import TableStore
from ledgerline.sources import delimited, order_feed
from ledgerline.sources.tables import SalesSources

PRODUCT_REJECTS = "product_csv_rejects"
ORDER_REJECTS = "order_feed_rejects"


def refresh_from_files(customers: DataFrame, product_lines: DataFrame, feed: DataFrame, store: TableStore) -> DataFrame:
    """Rebuild all tables in ``store``; returns stored gold.

    ``customers`` are the rows of the customer workbooks, ``product_lines`` the lines of the CSV files (``file_name``,
    ``line_no``, ``line``), and ``feed`` the order files (``file_name``, ``body``): JSON arrays or one object per line.
    """
    store.write(delimited.malformed_lines(product_lines), QUALITY, PRODUCT_REJECTS)
    store.write(order_feed.quarantine(feed), QUALITY, ORDER_REJECTS)
    orders = order_feed.scan_json_lines(feed).unionByName(order_feed.load_json_arrays(feed))
    products = delimited.well_formed_records(product_lines).drop("line_no")
    store_bronze(SalesSources(*(normalize_columns(df) for df in (customers, products, orders))), store)
    return build_from_bronze(store)
