"""The aviation and car-rental pipelines, their reports, loads and the rate model."""
