"""Jobs that prepare text for training language models.

Each module holds one operator, as a function from DataFrame to DataFrame, and the
job that applies it to its table.  Nothing else in the library imports this package.
"""
