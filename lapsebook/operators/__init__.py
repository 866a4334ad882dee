"""DataFrame transformations, from staging to the mart."""
