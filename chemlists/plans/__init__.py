"""Whole jobs over a folder of stored tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that write outputs put them under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`chemlists.session`).
"""
