"""The named jobs of the warehouse.  Each is a function of (spark, data_dir)
returning a lazy DataFrame; ``data_dir`` holds the raw tables."""
