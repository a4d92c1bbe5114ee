"""Filter, reshape, route and analyse streams of social-media posts with Apache Spark."""

__version__ = "0.1.0"
