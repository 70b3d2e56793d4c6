"""Payment fraud pipelines on Apache Spark: cleaning, features, models, stream scoring and alerts."""

__version__ = "0.1.0"
