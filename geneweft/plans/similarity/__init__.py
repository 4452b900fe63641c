"""Target, disease and drug similarity: co-occurrence baskets and nearest-neighbour search."""
