"""Domain-agnostic DataFrame operators: merges, version histories, medians and graph algorithms."""
