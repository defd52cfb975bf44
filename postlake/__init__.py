"""A Spark data lake for social media posts, with raw, staging, curated and features zones and an analytics layer."""

__version__ = "0.1.0"
