"""DataFrame -> DataFrame operators that Spark has no single built-in for:
spatial radius and nearest-neighbour joins, hospital choice, as-of lookups,
shortest paths and connected components."""
