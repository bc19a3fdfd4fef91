"""tallyline: running word totals and amount summaries over lines of text, on Spark.

The package turns lines (landed text files, Kafka-shaped message tables or live
streams) into two families of results:

* word totals: tokenized lines counted per word, ranked, merged, published as
  console reports, key-value hash payloads or SQL views;
* amount summaries: ``id,amount`` lines parsed into records and reduced to the
  maximum, minimum, sum, count, average and the five largest records, as one
  snapshot, per batch, per id, or as a running series.

Every transformation is a DataFrame -> DataFrame function built from Spark
built-in expressions, shared by batch and streaming code.
"""

__version__ = "0.1.0"
