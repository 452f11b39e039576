"""plans of visionframe."""
