"""Processing of the container data reported by the central lab."""
