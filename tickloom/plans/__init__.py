"""Ready-to-run jobs of the form ``job(spark, data_dir) -> DataFrame``.

A plan binds operators and jobs to the datasets in one directory. Plans that write tables, topics or
checkpoints read their output back and return it. They write to ``home`` if given, so that later
runs can resume, or otherwise to a temporary directory under ``spark.checkpoint.dir``. Each
``*_sql`` module holds the DuckDB reference queries used to test the corresponding plan module.
"""
