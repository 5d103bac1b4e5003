"""A demurrage and detention warehouse for container event feeds, built on PySpark."""

__version__ = "0.1.0"
