"""Neighbour searches that use spatial partitioning to compare only points that may be close."""
