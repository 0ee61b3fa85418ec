"""Wiring of the stages into jobs: the build graph, warehouse writes and refreshes."""
