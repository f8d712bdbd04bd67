"""plover: engagement analytics for social-media posts on Apache Spark.

Nested post documents are flattened into three record shapes, published as keyed
messages, ingested by replay-safe streaming queries into stored tables, and reported on
per micro-batch and over the whole history.
"""

__version__ = "0.1.0"
