"""Operators for preparing text corpora and vector tables for training language models.

Every operator takes a DataFrame and column names and returns a DataFrame or a Column, so it runs on any
table. Each module ends with the job that applies its operator to a folder of Parquet tables.
"""
