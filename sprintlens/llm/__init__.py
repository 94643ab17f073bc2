"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and a function of
``(spark, data_dir)`` that applies it to the stored tables.
"""
