"""Read the store's tables and feeds, and persist job output tables."""
