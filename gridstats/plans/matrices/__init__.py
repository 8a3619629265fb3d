"""Dense matrix and adjacency graph jobs."""
