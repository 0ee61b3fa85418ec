"""Readers for the raw inputs: the wide home-value table, the rent-area file and the
saved header-first JSON income responses."""
