"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over a DataFrame of
texts, and the query that applies it to the ``documents`` (or ``pages``)
table of a folder. Python functions run inside Spark tasks on Arrow batches;
Spark partitions and shuffles the work. Workers need this package on their
path (``--py-files`` on a cluster).
"""
