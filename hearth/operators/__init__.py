"""DataFrame -> DataFrame operators of the affordability warehouse."""
