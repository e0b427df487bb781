"""revlens: product-review analytics and recommendation on Apache Spark.

The package turns JSON-lines review deliveries into Parquet tables, cleans
them, reports on ratings, products, customers and time, scores review text
with a keyword lexicon, builds TF-IDF features and trains, evaluates and
applies recommendation, classification and clustering models.  Every public
function is DataFrame in, DataFrame out, so work stays lazy and distributed
until a sink or a model fit runs it.
"""

__version__ = "0.1.0"
