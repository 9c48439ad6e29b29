"""Operators that prepare web text for language-model training.

Every operator takes DataFrames and returns DataFrames; the functions taking
``(spark, data_dir)`` apply one operator to a stored table.
"""
