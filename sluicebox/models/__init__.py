"""Models trained on the star schema: categories, payment failures, segments, demand and recommendations."""
