"""Data sources and sinks: directories, CSV manifests and catalog tables."""
