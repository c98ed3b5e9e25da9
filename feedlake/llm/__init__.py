"""Preparing text corpora for language-model training.

Every module holds one operator over DataFrames (its docstring says what happens to
nulls, empty texts, repeated rows and extra columns) and the job that applies it to a
folder of tables, a function of ``(spark, tables_dir)``.
"""
