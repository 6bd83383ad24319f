"""Data sources and sinks: the catalog, the model registry and stored tables."""
