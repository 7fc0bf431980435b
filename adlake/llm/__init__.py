"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator: a function from a DataFrame of texts to a
DataFrame.  ``queries`` applies them to a folder of tables.
"""
