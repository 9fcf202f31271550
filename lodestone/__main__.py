"""Run one job from the command line.

    python -m lodestone weblog.access_log_report /data/tables --show 30
    python -m lodestone text.word_count /data/tables --out /data/out/word_count

The job is ``lodestone.plans.<module>.<function>`` called with the session and
the table folder; its table is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from lodestone.session import build_session


def main(argv: list[str] | None = None, stop: bool = True) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodestone", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> under lodestone.plans, e.g. weblog.top_endpoints")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lodestone.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    table = getattr(result, "result", result)
    if args.out:
        table.write.mode(args.mode).parquet(args.out)
    else:
        table.show(args.show, truncate=False)
    if stop:
        spark.stop()


if __name__ == "__main__":
    main()
