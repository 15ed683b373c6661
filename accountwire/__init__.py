"""Convert flat account extracts into nested, keyed change events, and maintain the feed."""

__version__ = "0.1.0"
