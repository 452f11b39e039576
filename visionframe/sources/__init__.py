"""sources of visionframe."""
