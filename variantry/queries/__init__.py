"""Predefined queries and jobs over a directory of input tables; see :mod:`variantry.sources.tables`.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

All queries follow these conventions:

- Names are compared as exact strings and sorted by code point. Ties are broken by name, ascending.
- A variant's *sample* is its per-row net revenue (commission minus cashback). Rows missing either amount
  or the variant are excluded, and duplicate rows are kept.
- In a pair, ``group_a`` sorts before ``group_b`` by name, and differences are a minus b. There is no control variant.
- Tests are two-sided at the 5% level. Statistics and p-values are rounded to six decimals in the output, but
  significance is evaluated before rounding.
- Undefined results, such as division by zero or the variance of a single value, are null and never NaN.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to it holds a DuckDB reference implementation.
The library never runs that SQL; the tests compare the Spark result against it. It hardcodes its constants
instead of importing them from the operators, so that the tests can catch an incorrect value.
"""
