"""Operators that prepare a text corpus for language-model training.

Every operator takes and returns DataFrames. Work inside a task runs on whole
Arrow batches with numpy; Spark partitions and shuffles it.
"""
