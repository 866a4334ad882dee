"""Statistical models of breakage and renewal.

Spark aggregates the data; only the models are assumed to be small.
"""
