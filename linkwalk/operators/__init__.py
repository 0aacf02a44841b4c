"""DataFrame transformations for graphs and scores."""
