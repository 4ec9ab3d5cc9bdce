"""DataFrame -> DataFrame operators of the shop analytics."""
