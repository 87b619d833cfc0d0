"""End-to-end queries over the delivery tables, each ``(spark, data_dir) -> DataFrame``."""
