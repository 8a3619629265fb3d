"""Hot-spot analysis using local spatial statistics."""
