"""Inputs: stored tables, file listings, ZIP archives and decoded log text."""
