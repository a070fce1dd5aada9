"""comove: find the ETFs whose daily return behaviour moves with a portfolio's holdings.

A library of DataFrame-to-DataFrame functions on Spark. It reads daily price
bars, profiles and cleans them, computes log returns, turns each series into
monthly return and volatility features, clusters them with K-means and ranks
ETFs for portfolios with a MinHash similarity join.
"""

__version__ = "0.1.0"
