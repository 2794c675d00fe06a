"""DataFrame operators: corpus extraction, graph profiles, ranking and orderings."""
