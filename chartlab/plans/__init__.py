"""Jobs: each ``run_*`` function takes a SparkSession and the folder holding the tables and
returns the job's result DataFrame. Jobs that change stored tables do so in a fresh run
folder below ``spark.checkpoint.dir``; the given tables are read, never written."""
