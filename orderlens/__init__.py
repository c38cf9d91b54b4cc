"""orderlens: order, product and customer analytics on Spark DataFrames.

Every analysis is a function from a :class:`~orderlens.sources.tables.ShopTables`
bundle (or from another analysis' DataFrame) to a lazy DataFrame. Nothing is
collected to the driver; Catalyst plans each analysis as one job.
"""

from orderlens.sources.tables import ShopTables, read_shop_tables

__all__ = ["ShopTables", "read_shop_tables"]
