"""Reusable DataFrame operators: dimension joins, ranking, grids and gaps."""
