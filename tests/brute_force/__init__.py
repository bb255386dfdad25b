"""Brute-force reference implementations of the queries in plain Python, used as test oracles.

Each function is named after its query, takes a :class:`tests.support.Data` and returns
the expected rows as tuples. This package does not import the library under test.
"""
