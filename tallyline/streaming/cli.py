"""Command line entry points for the continuous jobs.

    python -m tallyline.streaming.cli kafka-word-count-hash \\
        --broker localhost:9092 --topic test --hash-key words:count --trigger "5 seconds"

Jobs:

* ``socket-word-count-console`` / ``kafka-word-count-console``: running word
  totals printed in full, ranked, after every batch;
* ``socket-word-count-hash`` / ``kafka-word-count-hash`` (the main job):
  absolute totals of changed words upserted into a hash;
* ``socket-amount-summary-console`` / ``kafka-amount-summary-publish``:
  running summary and top five printed (and published as four lists);
* ``files-word-count-hash`` / ``files-amount-summary-publish``: the same jobs
  over a folder of landed text files, one file per batch;
* ``kafka-topic-archive``: every message, unchanged, to a Parquet table by day in ``--folder``;
* ``text-folder-filter``: once over a folder of text files, printing the lines
  that hold a literal string.

Stores are Redis (``--store redis``) or a Parquet folder (``--store
table:<folder>``).  The checkpoint folder defaults to a folder named after the
job under ``spark.checkpoint.dir``.  With ``--resume`` a hash or publish job first
takes over the totals or lists in its store; without it, it starts from zero.
Restarts keep the option of the first start and go on from the checkpoint.
"""

from __future__ import annotations

import argparse
import logging

from tallyline.operators.words import totals_from_hash
from tallyline.plans.words import filter_text_folder
from tallyline.session import build_session, checkpoint_root
from tallyline.sinks.stores import RedisHashStore, RedisListStore, TableHashStore, TableListStore, next_batch
from tallyline.sources import streams
from tallyline.sources.snapshots import SUMMARY_LIST_KEYS, as_first_seen
from tallyline.sources.text_files import ARRIVAL_TYPE, with_arrival
from tallyline.streaming.amount_summary import SummarySnapshots, start_amount_summary, state_from_lists
from tallyline.streaming.common import DEFAULT_TRIGGER, message_lines
from tallyline.streaming.topic_archive import start_topic_archive
from tallyline.streaming.word_count import start_word_count_console, start_word_count_hash

JOBS = ["socket-word-count-console", "kafka-word-count-console", "socket-word-count-hash", "kafka-word-count-hash",
        "socket-amount-summary-console", "kafka-amount-summary-publish", "files-word-count-hash",
        "files-amount-summary-publish", "kafka-topic-archive", "text-folder-filter"]


def parse_args(argv=None):
    p = argparse.ArgumentParser(prog="tallyline", description="Continuous word totals and amount summaries")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--broker", default="localhost:9092")
    p.add_argument("--topic", default="test")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--socket-host", default="localhost")
    p.add_argument("--socket-port", type=int, default=9999)
    p.add_argument("--folder", help="landed text files (files-* jobs), or the archive")
    p.add_argument("--resume", action="store_true", help="at the first start, take over what the store holds")
    p.add_argument("--hash-key", default="words:count")
    p.add_argument("--trigger", default=DEFAULT_TRIGGER)
    p.add_argument("--checkpoint")
    p.add_argument("--store", default="redis", help="'redis' or 'table:<folder>'")
    p.add_argument("--redis-host", default="localhost")
    p.add_argument("--redis-port", type=int, default=6379)
    p.add_argument("--quarantine")
    p.add_argument("--master", help="only without spark-submit, for instance local[*]")
    p.add_argument("--state-partitions", type=int, help="partitions of a new query's state")
    p.add_argument("--needle", default="Spark", help="what the lines of text-folder-filter must hold")
    return p.parse_args(argv)


def _stores(spark, args, checkpoint):
    if args.store.startswith("table:"):
        hashes, lists = (f"{args.store[len('table:'):]}/{name}" for name in ("hash", "lists"))
        last = spark.createDataFrame([(next_batch(spark, hashes), next_batch(spark, lists))], "hashes int, lists int")
        first = as_first_seen(last, checkpoint + "-store").first()
        return TableHashStore(hashes, first_batch=first.hashes), TableListStore(lists, first_batch=first.lists)
    return (RedisHashStore(args.redis_host, args.redis_port), RedisListStore(args.redis_host, args.redis_port))


def main(argv=None):
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master, app_name=args.job)
    if args.job == "text-folder-filter":
        filter_text_folder(spark, args.folder, args.needle)
        return
    checkpoint = args.checkpoint or f"{checkpoint_root(spark).rstrip('/')}/{args.job}"
    hash_store, list_store = _stores(spark, args, checkpoint)
    if args.job.startswith("kafka"):
        messages = streams.kafka_messages(spark, args.broker, args.topic, args.starting_offsets)
        if args.job == "kafka-topic-archive":
            start_topic_archive(messages, args.folder, checkpoint, args.topic, args.trigger, dedupe=False).awaitTermination()
            return
        lines = message_lines(messages, args.topic, dedupe=False)
    elif args.job.startswith("socket"):
        lines = streams.socket_lines(spark, args.socket_host, args.socket_port)
    else:
        lines = streams.landed_lines(spark, args.folder)
    name = args.job.replace("-", "_")
    if args.job.endswith("word-count-console"):
        query = start_word_count_console(lines, checkpoint, name, args.trigger,
                                         state_partitions=args.state_partitions)
    elif args.job.endswith("word-count-hash"):
        pair_log = args.store[len("table:"):] + "/pairs" if args.store.startswith("table:") else None
        initial = None
        if args.resume:
            initial = totals_from_hash(hash_store.read(spark, args.hash_key), args.hash_key)
        query = start_word_count_hash(lines, checkpoint, hash_store, args.hash_key, args.trigger, pair_log=pair_log,
                                      initial_totals=initial, state_partitions=args.state_partitions)
    else:
        if args.job.startswith("kafka"):
            arrival, arrival_type, prepare = ["partition", "offset"], "struct<partition:int,offset:bigint>", None
        elif args.job.startswith("files"):
            arrival, arrival_type = ["modified_at", "path", "block", "pos"], ARRIVAL_TYPE

            def prepare(batch):
                return with_arrival(batch.select("value", "_metadata"), args.folder)
        else:
            # A socket carries no position: earlier batches come first, then the order inside the batch.
            from pyspark.sql import functions as F
            arrival, arrival_type = ["batch", "seq"], "struct<batch:bigint,seq:bigint>"

            def prepare(batch):
                return batch.withColumn("seq", F.monotonically_increasing_id())
        initial = (None, None)
        if args.resume:
            stored = as_first_seen(list_store.read(spark, SUMMARY_LIST_KEYS), checkpoint + "-initial")
            initial = state_from_lists(stored, arrival, arrival_type)
        snaps = SummarySnapshots(checkpoint + "-snapshots", arrival_type, *initial)
        publish_lists = list_store if args.job.endswith("publish") else None
        query = start_amount_summary(lines, checkpoint, snaps, arrival, job_name=name, trigger=args.trigger,
                                     list_store=publish_lists, quarantine=args.quarantine, prepare=prepare,
                                     state_partitions=args.state_partitions)
    query.awaitTermination()


if __name__ == "__main__":
    main()
