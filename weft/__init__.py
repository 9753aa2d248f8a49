"""weft: batch data preparation and machine learning on Spark DataFrames.

Delimited text goes in, is split into fields, cleaned, converted, sorted or
sampled, feeds pyspark.ml trainers, and goes back out as text or saved models.
Every operator is a plain function from DataFrame (and parameters) to
DataFrame or model, so operators compose with ``DataFrame.transform`` and run
as ordinary Catalyst plans.
"""

__version__ = "0.1.0"
