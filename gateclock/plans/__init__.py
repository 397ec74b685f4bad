"""Named queries that run the library's operators and jobs on the standard tables in a data directory.

A plan is a public function that takes `(spark, data_dir)`, defined in one of this package's topic modules. If its
result can be expressed in SQL, an adjacent `<NAME>_SQL` constant holds a DuckDB reference query, written for clarity
rather than scale. The tests compare each plan's output with its reference query.

Most plans that write tables also accept a `store_dir`. If it is provided, tables are persisted there and later calls
resume from them; otherwise they exist only for the lifetime of the application.
"""
