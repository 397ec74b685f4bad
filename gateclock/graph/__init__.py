"""Graph algorithms on the airport network.

Flights are read once and reduced to edges. The algorithms then iterate with joins, and materialize each iteration
in shared scratch storage so that losing an executor requires recomputing at most one iteration.
"""
