"""Flight punctuality analytics on Apache Spark. See the README for an overview of the packages."""

__version__ = "0.2.0"
