"""The analyses: pure functions from a ShopTables bundle to a DataFrame."""
