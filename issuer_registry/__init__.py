"""Spark jobs that keep a registry of listed companies and their ownership up to date.

The package reads landed exchange feeds and company documents, cleans the nested
shareholder, board and subsidiary records they carry, links names to listed
companies and merges the results into a versioned profile table.  Every operator
is a DataFrame or Column function on Spark's public API.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
