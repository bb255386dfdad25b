"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each module mirrors the query module of the same name, with one constant per query. Jobs never
run this SQL. It is a separate, declarative implementation of the rules that the tests use
to verify the Spark results.
"""
