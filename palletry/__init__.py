"""palletry: warehouse fulfilment analytics on Spark.

Reports over order, pick, stock, scan-log and import tables of a warehouse
management system, written as lazy DataFrame functions: replenishment pull
lists, shortage checks, inventory and carton tracking, backlog and deadline
reports, picking audits, throughput, streaming trackers and learned models.
"""

__version__ = "0.1.0"
