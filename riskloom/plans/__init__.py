"""Ready-made queries over a lender's tables. Each takes a session and the folder that holds the tables.

A module named ``*_sql`` states the results of its neighbour in plain DuckDB SQL; the tests compare the two.
"""
