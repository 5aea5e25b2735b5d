"""The retail pipeline: its four feeds, its bronze, silver and gold datasets, and their orchestration."""
