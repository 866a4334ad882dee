"""The models as lazy plans over the raw sources, and the queries that return them."""
