"""Jobs and queries over a folder of tables.

Each public function takes a SparkSession and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
publish tables write them below the cluster's shared folder
(``spark.checkpoint.dir``).
"""
