"""Build and analyze customer journeys: the sessions that precede each conversion."""
