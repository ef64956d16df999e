"""A layered data lake and its reports for an online marketplace, written for Spark."""

__version__ = "0.2.0"
