"""operators of visionframe."""
