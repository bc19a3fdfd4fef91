"""Continuous jobs: running word totals and running amount summaries.

Both jobs read a line stream (Kafka topic, socket, landed files), keep
recoverable state in the checkpoint folder and publish after every batch:

* word totals are a streaming aggregation (state store keyed by word, RocksDB
  by default), printed in full (complete mode) or upserted into a hash
  (update mode, only the words a batch changed);
* the amount summary is a constant-size snapshot (one summary row and the top
  ``k`` records) versioned by batch id beside the checkpoint; each batch merges
  its own partial into the previous snapshot, so a replayed batch recomputes
  the same snapshot and nothing is counted twice.
"""
