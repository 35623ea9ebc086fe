"""Business rules implemented as DataFrame transformations. They never modify stored tables."""
