"""Business logic for the feed, implemented as DataFrame transformations."""
