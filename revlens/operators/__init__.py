"""DataFrame -> DataFrame steps of the review pipeline."""
