"""Bronze, silver and gold layers for a music catalog and its listeners' libraries, on Spark."""

__version__ = "0.1.0"
