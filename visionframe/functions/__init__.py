"""functions of visionframe."""
