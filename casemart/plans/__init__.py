"""DataFrame plans for the issue domain, with one package per subject area.

Builders take DataFrames and return a DataFrame. Queries take `(spark, data_dir)` and apply the
builders to the tables in that directory. The `.sql` files contain the equivalent DuckDB queries.
"""
