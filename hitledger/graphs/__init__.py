"""Graph algorithms on DataFrames of edges ``(src, dst, weight)`` between named nodes.

Iterations run as joins and aggregations. State is written to the shared checkpoint directory every
few iterations to truncate lineage, so recovery from a lost executor starts at the last checkpoint.
"""
