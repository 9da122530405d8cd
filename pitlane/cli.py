"""Command-line entry points for the batch jobs.

    python -m pitlane ingest --data DIR --output PATH
    python -m pitlane ingest-upload --file PATH --output PATH
    python -m pitlane score-wear --dataset PATH --output PATH [--smoothing 0.6] [--wear-rate 0.002]
    python -m pitlane train --dataset PATH --output MODEL [--model random_forest|mlp]
    python -m pitlane train-components --dataset PATH --output MODELS
    python -m pitlane backtest --dataset PATH --output PATH
    python -m pitlane infer --dataset PATH --model MODEL --output PATH
    python -m pitlane publish --data DIR --snapshot PATH [--model MODEL]

``--data`` is a folder with one Parquet table per name (``labelled_laps``,
``telemetry_raw``, ...), where ``ingest`` also takes CSV feeds; ``--dataset`` is one per-lap table, Parquet or CSV.
"""

from __future__ import annotations

import argparse
import json
import sys

from pitlane.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pitlane", description="Lap features, wear and failure-risk jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="raw feeds to labelled per-lap features")
    ingest.add_argument("--data", required=True)
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--lap-source", choices=["feed", "window"], default="feed")
    upload = sub.add_parser("ingest-upload", help="one file of readings (long or wide) to per-lap features")
    upload.add_argument("--file", required=True, help="Parquet, or CSV by a .csv suffix")
    upload.add_argument("--output", required=True)
    upload.add_argument("--time-column", default=None)
    wear = sub.add_parser("score-wear", help="stored per-lap features to a wear-score table")
    wear.add_argument("--dataset", required=True, help="per-lap features, Parquet or .csv")
    wear.add_argument("--output", required=True, help="score table, Parquet or .csv")
    wear.add_argument("--smoothing", type=float, default=0.6)
    wear.add_argument("--wear-rate", type=float, default=0.002)
    train = sub.add_parser("train", help="train and save the DNF classifier")
    train.add_argument("--dataset", required=True, help="labelled per-lap features")
    train.add_argument("--output", required=True, help="where to save the model")
    train.add_argument("--model", choices=["random_forest", "mlp"], default="random_forest")
    comps = sub.add_parser("train-components", help="train and save one classifier per component")
    comps.add_argument("--dataset", required=True, help="labelled per-lap features")
    comps.add_argument("--output", required=True, help="where to save the models")
    back = sub.add_parser("backtest", help="how early the DNF model warns of failures in vehicles it never saw")
    back.add_argument("--dataset", required=True, help="labelled per-lap features")
    back.add_argument("--output", required=True, help="one row per vehicle")
    infer = sub.add_parser("infer", help="score the given per-lap table with the saved DNF model")
    infer.add_argument("--dataset", required=True, help="per-lap features; labels are not needed")
    infer.add_argument("--model", required=True, help="a saved model")
    infer.add_argument("--output", required=True)
    publish = sub.add_parser("publish", help="publish each car's latest score into the keyed snapshot")
    publish.add_argument("--data", required=True)
    publish.add_argument("--snapshot", required=True, help="folder of the published versions")
    publish.add_argument("--model", help="score the stored laps with this model first; else stored scores are published")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("pitlane-" + args.command)
    if args.command == "ingest":
        from pitlane.plans import ingest_jobs

        counts = ingest_jobs.ingest_race(spark, args.data, args.output, lap_source=args.lap_source)
        print(json.dumps({"written": args.output, **counts}))
    elif args.command == "ingest-upload":
        from pitlane.plans import ingest_jobs
        from pitlane.sources.tables import write_table

        write_table(ingest_jobs.ingest_upload(spark, args.file, args.time_column), args.output)
        print(json.dumps({"written": args.output}))
    elif args.command == "score-wear":
        from pitlane.plans import wear_jobs

        out = wear_jobs.score_wear_file(spark, args.dataset, args.output, smoothing=args.smoothing,
                                        wear_rate=args.wear_rate)
        print(json.dumps({"written": args.output, "rows": out.count()}))
    elif args.command == "train":
        from pitlane.plans import model_jobs
        from pitlane.sources.tables import read_table

        config = model_jobs.DNF_MLP if args.model == "mlp" else model_jobs.DNF_FOREST
        model = model_jobs.train_and_save(spark, read_table(spark, args.dataset), args.output, config)
        print(json.dumps({"model": args.output, "metrics": model.metrics}, default=float))
    elif args.command == "train-components":
        from pitlane.plans import model_jobs
        from pitlane.sources.tables import read_table

        models = model_jobs.train_components(spark, read_table(spark, args.dataset), args.output)
        print(json.dumps({"models": args.output, "trained": [name for name, model in models.items() if model]}))
    elif args.command == "backtest":
        from pitlane.plans import model_jobs
        from pitlane.sources.tables import read_table, write_table

        warnings, metrics = model_jobs.backtest_warnings(spark, read_table(spark, args.dataset))
        write_table(warnings, args.output)
        print(json.dumps({"written": args.output, "metrics": metrics}))
    elif args.command == "infer":
        from pitlane.plans import model_jobs
        from pitlane.sources import model_store
        from pitlane.sources.tables import read_table, write_table

        model = model_store.load_model(spark, args.model)
        write_table(model_jobs.score_laps(model, read_table(spark, args.dataset)), args.output)
        print(json.dumps({"written": args.output}))
    elif args.command == "publish":
        from pitlane.plans import publish_jobs

        if args.model:
            table = publish_jobs.score_and_publish(spark, args.data, args.snapshot, args.model)
        else:
            table = publish_jobs.snapshot_upsert(spark, args.data, args.snapshot)
        print(json.dumps({"snapshot": args.snapshot, "vehicles": table.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
