"""Command line: run the team's jobs with ``python -m loomtext``.

    python -m loomtext prepare  WORKBOOKS_DIR            # review workbooks -> corpus CSV
    python -m loomtext split    CORPUS_CSV               # corpus CSV -> split and batch table
    python -m loomtext train    TABLES_DIR               # step-wise training with checkpoints
    python -m loomtext test     TABLES_DIR               # accuracy over full batches, bad cases
    python -m loomtext stream   TABLES_DIR LANDING_DIR   # score lines that arrived in a folder
    python -m loomtext report   NAME TABLES_DIR          # any table job, e.g. label_counts

Every command prints where its output was written (below
``spark.checkpoint.dir``, or ``--out``) and a few result rows.  The session
comes from ``SparkSession.builder.getOrCreate()``, so cluster settings come
from the environment (``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from .plans import corpus, history, model, review, scoring, splits, stored_model, text
from .session import new_work_path

REPORT_MODULES = (corpus, splits, text, scoring, history, review, model)


def _report_job(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def _finish(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> None:
    path = out or new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    print(f"wrote {path}")
    for row in spark.read.parquet(path).limit(10).collect():
        print(row)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loomtext", description=__doc__.splitlines()[0])
    parser.add_argument("--out", help="output folder (default: a new folder below spark.checkpoint.dir)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("prepare", help="review workbooks -> labelled corpus CSV").add_argument("workbooks_dir")
    sub.add_parser("split", help="corpus CSV -> split and batch table").add_argument("corpus_csv")
    sub.add_parser("train", help="step-wise head training with checkpoints").add_argument("tables_dir")
    sub.add_parser("test", help="accuracy over full batches, bad cases written").add_argument("tables_dir")
    stream = sub.add_parser("stream", help="score the lines that arrived in a landing folder")
    stream.add_argument("tables_dir")
    stream.add_argument("landing_dir")
    report = sub.add_parser("report", help="run any table job by name")
    report.add_argument("name")
    report.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loomtext-{args.command}").getOrCreate()
    if args.command == "prepare":
        _finish(spark, review.prepare_training_corpus(spark, args.workbooks_dir), args.out, "corpus")
    elif args.command == "split":
        report = new_work_path(spark, "corpus_report")
        table = splits.build_training_set(spark, args.corpus_csv, report_path=report)
        for row in spark.read.parquet(f"{report}/shape").collect():
            print(f"{row.stage} the label filter: {row.n_rows} rows, {row.n_columns} columns, {row.n_labels} labels")
        print(f"counts per label in {report}/labels")
        _finish(spark, table, args.out, "training_set")
    elif args.command == "train":
        _finish(spark, model.train_classifier(spark, args.tables_dir), args.out, "history")
    elif args.command == "test":
        _finish(spark, scoring.evaluate_test_split(spark, args.tables_dir), args.out, "evaluation")
    elif args.command == "stream":
        from .streaming import live

        text_model = stored_model.stored_classifier(spark, args.tables_dir)
        work = args.out or new_work_path(spark, "live")
        scored = live.run_scoring(spark, args.landing_dir, f"{work}/sink", f"{work}/checkpoint", text_model.score)
        print(f"scored lines in {work}/sink: {scored.count()}")
    else:
        _finish(spark, _report_job(args.name)(spark, args.tables_dir), args.out, args.name)
    return 0


if __name__ == "__main__":
    sys.exit(main())
