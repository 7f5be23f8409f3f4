"""Operators for preparing language-model training data, each one a distributed Spark job.

Every module holds one operator with its own general interface; ``queries`` applies them to the
``documents`` and ``embeddings`` tables of a folder. Nothing else in the package imports this one.
"""
