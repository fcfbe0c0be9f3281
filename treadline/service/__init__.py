"""Workshop service analytics."""
