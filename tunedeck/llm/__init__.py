"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and returns one; the functions that take
``(spark, folder)`` apply an operator to a whole table of a folder of Parquet
tables. Nothing else in the library imports this package.
"""
