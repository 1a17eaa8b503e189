"""Operations that prepare text corpora for training language models.

Each module holds one operation as functions from DataFrames to DataFrames, and a query function taking
``(spark, tables_dir)`` that applies it to the whole ``documents`` (or ``embeddings``) table.
"""
