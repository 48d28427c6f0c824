"""Preparing text for model training: filtering, deduplication, counting, indexing and packing.

Every operator takes DataFrames and returns DataFrames, reads whole texts and picks the columns it
needs, so extra columns are ignored. speedprofile.llm.queries applies them to a folder of tables.
"""
