"""postmood: sentiment labelling of short posts on Spark.

The library selects posts by tracked phrases and hashtags, fans them out into
keyed topic records, cleans their text, scores it against positive, negative
and stop word lists, labels each post, and trains and evaluates a decision tree
on the labelled rows. Every step is a DataFrame expression or a pyspark.ml
stage, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
