"""shoplake: an e-commerce lake and warehouse built on Spark.

The library snapshots a shop's operational tables into a layered Parquet lake
(raw, processed, serving), checks and cleans them, models a star schema of seven
dimensions and an order fact, loads that star into warehouse tables and answers
sales, finance, product, customer and time reports over it.  Change messages from
the shop database are landed, decoded and applied with Structured Streaming.

Every transform is a function from DataFrames to a DataFrame; jobs read tables,
call transforms and write results.  Nothing is collected to the driver.
"""

__version__ = "0.1.0"
