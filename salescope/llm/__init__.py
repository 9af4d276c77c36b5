"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents, pages or vectors.
Python runs only inside tasks, on Arrow batches; Spark partitions, shuffles and
stores everything that grows with the corpus.
"""
