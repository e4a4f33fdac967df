"""Test data builders and brute-force reference implementations of the queries in plain Python."""
