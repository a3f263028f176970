"""Graph algorithms, mostly implemented as supersteps over ``plans.adjacency``."""
