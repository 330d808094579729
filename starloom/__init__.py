"""starloom: a Spark loader that keeps a retail star schema current.

It reads hourly snapshots of six operational tables, checks keys and
constraints, upserts them into a staging layer with stable surrogate keys and
audit stamps, and builds customer, product and calendar dimensions and an
order-line fact, all with DataFrame operations.
"""

__version__ = "0.3.0"
