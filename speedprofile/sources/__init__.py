"""Readers and writers: lookups, tiled fact tables and the staged datasets between the steps."""
