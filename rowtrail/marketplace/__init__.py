"""Jobs and reports for a ticket marketplace that tracks the history of its listings and orders.

Every entry point takes a SparkSession and the input table directory, and returns a DataFrame.
Entry points that write tables also accept a ``Warehouse``, which defaults to a new scratch warehouse.
``valid_to`` is returned as a string if it can contain the far-future sentinel, which pandas cannot represent.

``sql/`` contains independent DuckDB reference queries for most results. The tests compare the two implementations.
"""
