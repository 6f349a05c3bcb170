"""Command-line entry points, for ``spark-submit -m``-style runs.

    python -m revlens train --source DIR --model PATH --output DIR
    python -m revlens tune --source DIR --model PATH [--strengths 0 0.01 0.1]
    python -m revlens train-from-exports --source DIR --model PATH --output DIR
    python -m revlens refresh --source DIR --serving DIR --output DIR [--exports DIR]
    python -m revlens land --source DIR --output DIR
    python -m revlens land-folder --input DIR --output DIR
    python -m revlens prepare --source DIR --output PATH
    python -m revlens publish --source DIR --destination PATH
    python -m revlens score-stream --model PATH --output DIR --checkpoint DIR
           (--source DIR | --kafka-servers HOST:PORT --topic NAME)
           [--trigger "5 seconds"] [--batch-counts DIR] [--max-per-trigger N]
    python -m revlens compact --table DIR [--target-mb 128] [--every SECONDS]
    python -m revlens report offline|live --source DIR [--output PATH]

The master and resources come from ``spark-submit``; shared folders for
checkpoints come from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from revlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="train, evaluate, save the model and publish tables")
    t.add_argument("--source", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--output", required=True)

    tu = sub.add_parser("tune", help="choose the regularisation strength and save that model")
    tu.add_argument("--source", required=True)
    tu.add_argument("--model", required=True)
    tu.add_argument("--strengths", type=float, nargs="+", default=[0.0, 0.001, 0.01, 0.1])

    te = sub.add_parser("train-from-exports", help="train straight from raw CSV exports")
    te.add_argument("--source", help="folder holding review_exports.parquet")
    te.add_argument("--input", help="folder of raw CSV export files")
    te.add_argument("--model", required=True)
    te.add_argument("--output", required=True)

    rf = sub.add_parser("refresh", help="retrain with new exports; use the new model if it is as good")
    rf.add_argument("--source", required=True, help="folder holding reviews.parquet")
    rf.add_argument("--exports", help="folder holding review_exports.parquet; by default --source")
    rf.add_argument("--serving", required=True, help="folder of served models; pass it to score-stream --model")
    rf.add_argument("--output", required=True)

    co = sub.add_parser("compact", help="merge the small files of a stream's table")
    co.add_argument("--table", required=True)
    co.add_argument("--target-mb", type=int, default=128)
    co.add_argument("--every", type=float, help="seconds between passes; without it there is one")

    la = sub.add_parser("land", help="parse export bodies of review_exports.parquet")
    la.add_argument("--source", required=True)
    la.add_argument("--output", required=True)

    lf = sub.add_parser("land-folder", help="parse a folder of raw CSV export files")
    lf.add_argument("--input", required=True)
    lf.add_argument("--output", required=True)

    pr = sub.add_parser("prepare", help="write the prepared review table")
    pr.add_argument("--source", required=True)
    pr.add_argument("--output", required=True)

    pu = sub.add_parser("publish", help="publish the replay reviews as JSON messages")
    pu.add_argument("--source", required=True)
    pu.add_argument("--destination", help="text folder (default format)")
    pu.add_argument("--kafka-servers")
    pu.add_argument("--topic")

    ss = sub.add_parser("score-stream", help="score the review topic continuously")
    ss.add_argument("--model", required=True, help="a saved model or a folder of served ones")
    ss.add_argument("--output", required=True)
    ss.add_argument("--checkpoint", required=True)
    ss.add_argument("--source", help="folder holding review_messages.parquet files")
    ss.add_argument("--kafka-servers")
    ss.add_argument("--topic")
    ss.add_argument("--trigger", help='processing-time trigger such as "5 seconds"')
    ss.add_argument("--batch-counts")
    ss.add_argument("--feed", help="folder that gets each prediction as a JSON message")
    ss.add_argument("--running", help="folder of running tables to keep current; pass it to report live")
    ss.add_argument("--max-per-trigger", type=int)

    rt = sub.add_parser("running-tables", help="keep the live report's tables current")
    rt.add_argument("--source", required=True)
    rt.add_argument("--folder", required=True, help="tables and checkpoints; pass it to report live")
    rt.add_argument("--trigger", help='processing-time trigger such as "5 seconds"')

    rp = sub.add_parser("report", help="compute a dashboard report")
    rp.add_argument("kind", choices=["offline", "live"])
    rp.add_argument("--source", help="folder of tables")
    rp.add_argument("--running", help="folder of running tables (live)")
    rp.add_argument("--output", help="write the report row as JSON here")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run one job; returns the exit code."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"revlens-{args.command}")
    from revlens.plans import exports, messages, preparation, reports, streams, training

    if args.command == "train":
        training.train_sentiment_model(spark, args.source, args.model, args.output).show()
    elif args.command == "tune":
        training.tune_sentiment_model(spark, args.source, args.strengths, args.model).show()
    elif args.command == "train-from-exports":
        if args.input:
            exports.train_from_export_folder(spark, args.input, args.model, args.output).show()
        else:
            exports.train_from_csv_exports(spark, args.source, args.model, args.output).show()
    elif args.command == "refresh":
        from revlens.plans.refresh import refresh_sentiment_model
        refresh_sentiment_model(spark, args.source, args.serving, args.output, args.exports).show()
    elif args.command == "compact":
        _compact(spark, args)
    elif args.command == "land":
        exports.land_review_exports(spark, args.source, args.output)
    elif args.command == "land-folder":
        exports.land_export_folder(spark, args.input, args.output)
    elif args.command == "prepare":
        preparation.prepare_reviews(spark, args.source, args.output)
    elif args.command == "publish":
        if args.kafka_servers:
            messages.publish_replay_messages(
                spark, args.source, fmt="kafka",
                options={"kafka.bootstrap.servers": args.kafka_servers, "topic": args.topic})
        else:
            messages.publish_replay_messages(spark, args.source, args.destination)
    elif args.command == "score-stream":
        _score_stream(spark, args)
    elif args.command == "running-tables":
        for query in streams.start_running_tables(spark, args.source, args.folder,
                                                  processing_time=args.trigger):
            query.awaitTermination()
    elif args.command == "report":
        if args.kind == "live" and args.running:
            report = streams.live_report_from_running(
                spark, *(f"{args.running}/{name}" for name in ("totals", "latest", "recent")))
        else:
            report = (reports.offline_dashboard_report if args.kind == "offline"
                      else reports.live_dashboard_report)(spark, args.source)
        if args.output:
            from revlens.session import assert_replaceable
            assert_replaceable(spark, args.output, "_SUCCESS")
            report.coalesce(1).write.mode("overwrite").json(args.output)
        else:
            report.show(truncate=False)
    return 0


def _compact(spark, args) -> None:
    import time

    from revlens.streaming.compaction import Compactor
    compactor = Compactor(args.table, args.target_mb << 20)
    compactor.run(spark)
    while args.every:
        time.sleep(args.every)
        compactor.run(spark)


def _score_stream(spark, args) -> None:
    from revlens.operators import model as mdl
    from revlens.operators.served_model import model_in_use
    from revlens.sources.tables import table_path
    from revlens.streaming import queries as sq
    from revlens.streaming.sources import message_stream

    model = mdl.load(model_in_use(spark, args.model) or args.model)
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
        if args.max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(args.max_per_trigger)
        stream = message_stream(spark, fmt="kafka", options=options)
    else:
        stream = message_stream(spark, table_path(args.source, "review_messages"),
                                max_files_per_trigger=args.max_per_trigger)
    query = sq.start_scoring(stream, model, args.output, args.checkpoint,
                             batch_counts=args.batch_counts, processing_time=args.trigger,
                             feed=args.feed, running=args.running)
    sq.run_to_end(query)


if __name__ == "__main__":
    sys.exit(main())
