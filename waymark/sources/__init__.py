"""Where data comes from and goes to: Parquet folders, raw deliveries, the catalog and relational databases."""
