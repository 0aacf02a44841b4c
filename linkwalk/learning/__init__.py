"""Learn labels, visits and ranking parameters from the graph and from observed data."""
