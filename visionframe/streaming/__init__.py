"""streaming of visionframe."""
