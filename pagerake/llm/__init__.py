"""Jobs that prepare text corpora for training language models.

Every job takes DataFrames and returns DataFrames; texts are read whole, work
per document runs in Arrow batches inside tasks, and everything that compares
documents is a Spark join, grouping or sort.
"""
