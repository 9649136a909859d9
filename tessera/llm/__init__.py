"""Operators that prepare large text corpora for training language models.

Each module holds one operator (a function from DataFrame to DataFrame with its own parameters);
``queries`` applies them to whole tables.  Text work runs in Arrow batches on the executors; Spark
partitions, shuffles, groups and joins the rows.
"""
