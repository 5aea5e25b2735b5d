"""Data sources and storage: landing directories, archives and warehouse tables."""
