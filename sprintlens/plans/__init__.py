"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``NAME.parquet``. The plans
are lazy; nothing runs until the caller writes or collects the result.
"""
