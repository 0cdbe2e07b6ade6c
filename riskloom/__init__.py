"""Credit-risk modelling on Spark: features, training sets, models and evaluation reports."""

__version__ = "0.1.0"
