"""Retail reports on sales, returns and inventory across the store, catalog and web channels."""
