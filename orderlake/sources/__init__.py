"""Reading, landing, registering and storing tables."""

from orderlake.sources.landing import land_days, read_days, rewrite_days_distinct
from orderlake.sources.lookups import read_address, read_lookup_jdbc, read_product
from orderlake.sources.order_log import read_order_log, read_raw_log, type_order_log
from orderlake.sources.warehouse import read_table, write_table

__all__ = [
    "land_days", "read_days", "rewrite_days_distinct", "read_address", "read_lookup_jdbc",
    "read_product", "read_order_log", "read_raw_log", "type_order_log", "read_table",
    "write_table",
]
