"""hitparade: weekly music-chart warehouse jobs on Spark.

Extraction of chart rows from stored pages, loads by replace / append / upsert,
validation, streaming ingestion and cross-source chart analytics. Jobs live in
:mod:`hitparade.plans` and :mod:`hitparade.streaming`; each takes a session and
a data folder and returns a DataFrame.
"""
