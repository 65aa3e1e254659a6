"""Word-trigram language models by deleted estimation, built on Spark."""

__version__ = "0.1.0"
