"""Command-line entry points, for ``spark-submit`` or ``python -m txn_analytics``.

    python -m txn_analytics consumer --config app.ini [--once]
    python -m txn_analytics producer --config app.ini [--once]
    python -m txn_analytics report topic_reports.group_summary /data/payments /out/group_summary

``consumer`` runs the streaming consumer from the ``[consumer]`` settings (environment
variables ``TXN_CONSUMER_*`` override them) until stopped; ``--once`` drains the available
input and exits. ``producer`` publishes generated transactions from the ``[producer]``
settings, drawing from the dictionaries in ``--data-dir``. ``report`` runs a job of
``txn_analytics.plans`` (``<module>.<function>``) over a directory of tables and writes its
result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from txn_analytics.plans import batch_replay, producer_jobs, stream_jobs, topic_reports


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("txn-analytics").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _job(name: str):
    """``<module>.<function>`` of ``txn_analytics.plans``, e.g. ``topic_reports.group_summary``."""
    module_name, _, function = name.partition(".")
    modules = {m.__name__.rsplit(".", 1)[-1]: m for m in (topic_reports, batch_replay, stream_jobs, producer_jobs)}
    fn = getattr(modules.get(module_name), function, None) if function else None
    if not callable(fn):
        raise SystemExit(f"unknown job {name}; use <module>.<function> from {sorted(modules)}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txn_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("consumer", help="run the streaming consumer")
    c.add_argument("--config")
    c.add_argument("--once", action="store_true", help="drain the available input and stop")
    p = sub.add_parser("producer", help="publish generated transactions")
    p.add_argument("--config")
    p.add_argument("--data-dir", required=True, help="directory holding the dictionaries")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="publish one batch and stop")
    r = sub.add_parser("report", help="run a named job and store its result")
    r.add_argument("name")
    r.add_argument("data_dir")
    r.add_argument("output")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "consumer":
        from txn_analytics.streaming.consumer import ConsumerSettings, start_consumer

        query = start_consumer(spark, ConsumerSettings.load(args.config), available_now=args.once)
        query.awaitTermination()
    elif args.command == "producer":
        settings = producer_jobs.ProducerSettings.load(args.config)
        dicts = producer_jobs.dictionaries(spark, args.data_dir)
        producer_jobs.run_producer(spark, settings, dicts, args.checkpoint, available_now=args.once).awaitTermination()
    else:
        _job(args.name)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
