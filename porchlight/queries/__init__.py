"""Built-in queries over a data folder, each a function of `(spark, data_dir)` that returns a DataFrame.

The folder contains five Parquet tables: `sold`, `listings`, `mortgage_rates`, `school_districts` and
`extract_records`. Queries that can be expressed in SQL have a `.sql` file of the same name in the same
directory; see `porchlight.queries.statements`.
"""
