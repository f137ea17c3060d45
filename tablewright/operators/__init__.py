"""General-purpose DataFrame operators.

They share these conventions:

* Null and NaN both mean "missing". Empty strings and zero are valid values. Numbers must be finite.
* String comparison is exact: case, leading and trailing spaces and Unicode form all matter.
* A ``key`` argument names the columns that identify a row. They are excluded from statistics.
* Column names that begin with an underscore are reserved for internal use.
* Results do not depend on the order or the partitioning of the input.
* Results are collected to the driver only if their size is determined by the arguments (columns,
  bins, clusters) or has been checked against a limit.
"""
