"""End-to-end analyses as Spark jobs: each ``*_job(spark, data_dir)`` reads the tables
of a data folder and returns a DataFrame; ``*_sql`` modules hold reference SQL used
to test them."""
