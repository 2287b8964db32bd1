"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a corpus folder.  Work inside a task is done with
numpy on Arrow batches; Spark partitions, shuffles and recovers it.
"""
