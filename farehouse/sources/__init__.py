"""Data sources and sinks: the stage, exports and lakehouse tables."""
