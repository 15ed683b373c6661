"""Writers for topics, CSV folders and stored tables."""
