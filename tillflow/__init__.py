"""PySpark streaming and batch analytics for e-commerce app logs and change data capture (CDC) events."""

__version__ = "0.1.0"
