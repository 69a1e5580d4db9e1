"""Data sources: the message bus, input tables and the device registry."""
