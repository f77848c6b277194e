"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over DataFrames: quality scoring, near-duplicate
and repeated-passage removal, benchmark decontamination, personal-data spans,
balanced shards, chat formatting, tokenisation with an indexed binary output,
and exact vector search. ``queries`` applies them to a folder of Parquet tables.
"""
