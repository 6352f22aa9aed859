"""cellarbook: batch and streaming analytics for a wine and spirits trading ledger on Spark.

The package turns three raw inputs (a delimited trade log, a JSON Lines product catalog and
irregular market price quotes) plus an opening-stock table into clean tables, one priced fact
table and reports. Every operator is a DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
