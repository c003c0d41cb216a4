"""Raw, stage and mart layers for cumulative totals by place and day, built on PySpark."""

__version__ = "0.2.0"
