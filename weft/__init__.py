"""weft: Spark-native jobs for friend graphs, text indexes, reviews, matrices,
message streams and recommendation.

Layout:
  sources/    table readers and text, topic and search-index sinks
  functions/  Column -> Column building blocks (parsing, cleaning, tagging)
  operators/  DataFrame -> DataFrame building blocks (graph, index, ML, ...)
  plans/      end-to-end batch jobs taking (spark, base_dir)
  streaming/  Structured Streaming jobs over the message feed
"""

__all__ = ["session"]
