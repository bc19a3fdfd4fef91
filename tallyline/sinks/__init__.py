"""Outputs: console reports, key-value hashes and lists, quarantine tables.

Stores come in two forms with one interface: a Redis client (imported lazily,
as the client library is optional) and a Parquet table folder that keeps the
same contents, for clusters without a key-value server and for replays.
"""
