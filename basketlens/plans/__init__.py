"""End-to-end pipelines that compose operators to read input tables and write outputs."""
