"""Jobs on a directed graph with self-loops, duplicate edges and endpoints missing from the vertex table."""
