"""General-purpose DataFrame operators with no trip-specific logic."""
