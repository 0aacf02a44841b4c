"""Rank vertices by damped random walks."""
