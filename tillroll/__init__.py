"""tillroll: retail order-line analytics on Apache Spark.

Loads raw order lines, profiles and cleans them, splits purchases from
returns, builds a star schema, scores customers by recency, frequency and
monetary value (RFM) with exact quintiles, and publishes segment, product,
country and trend reports, CSV extracts and streaming views of a live feed.

Every operator is a function of DataFrames that returns a DataFrame; the
``jobs`` module binds them to tables stored as Parquet files in one folder.
"""

__version__ = "0.1.0"
