"""PySpark analytics for cancer waiting times, patient pathways and machine capacity."""

__version__ = "0.1.0"
