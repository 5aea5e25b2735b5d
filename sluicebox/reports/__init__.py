"""Reports on the feeds, the landed files and the star schema. Each returns a DataFrame."""
