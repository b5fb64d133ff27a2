"""Graph algorithms implemented with joins and aggregations.

A graph is represented by an edge DataFrame with ``src`` and ``dst`` columns and, if the vertices have
attributes, a vertex DataFrame with a ``vertex_id`` column.
"""
