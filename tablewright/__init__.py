"""Prepare, explore and segment tabular data with Spark.

* ``sources`` reads and writes tables.
* ``functions`` builds the SQL expressions shared by the operators.
* ``operators`` provides reusable steps that take a DataFrame and return a DataFrame or fitted model.
* ``plans`` composes operators into jobs for the property, customer, passenger and flower datasets.
* ``streaming`` incrementally updates stored tables as new rows arrive.
"""

__version__ = "0.1.0"
