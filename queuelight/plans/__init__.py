"""Jobs that load, build, publish and maintain the reporting tables."""
