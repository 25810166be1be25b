"""Marketplace listing analytics on Spark.

Jobs turn captured search pages and stored ad records into cleaned listings,
dealer offers, competitor price comparisons, market-size counts, ad detail
tables, contact reports and goods price lists.  Every job is a DataFrame
transformation; see README.md for the list of jobs and how to run them.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
