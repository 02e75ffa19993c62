"""Reports over the cleansed tables: sales, customers, inventory and data quality."""
