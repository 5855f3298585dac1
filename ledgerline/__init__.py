"""ledgerline: a Spark-native sales lakehouse.

The package turns raw customer, product and order sources into bronze, quality,
silver and gold tables, and answers profit reports and analytics over them. Every
operator is a DataFrame transformation, so Catalyst plans it and it runs on
however many executors the session has.

Sub-packages:

* ``functions``  column rules (cleansing, parsing, money sums, header names)
* ``sources``    readers for the raw formats (CSV lines, JSON feed files, workbooks)
* ``operators``  dimension, fact, quality, aggregate, report and model operators
* ``plans``      table sinks and the multi-table refresh jobs
* ``streaming``  Structured Streaming versions of the ingest and enrichment jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
