"""Logical plans for the bronze, silver and gold layers, shared by batch and streaming jobs."""
