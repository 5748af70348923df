"""DataFrame operators of the reactivation lanes."""
