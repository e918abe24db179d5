"""DataFrame operators: cleaning, ranking, dimensions, reports, sketches and models."""
