"""Model fitting, decomposition, neighbour search, clustering and quality metrics."""
