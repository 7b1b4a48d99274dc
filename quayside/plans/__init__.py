"""Business logic as DataFrame transformations, independent of storage paths."""
