"""Whole jobs composed from the operators: one lazy plan over all tiles, or staged in two steps."""
