"""Inputs: Parquet tables, folders of text files, Kafka topics, sockets, generated records."""
