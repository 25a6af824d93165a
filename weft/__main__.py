"""Run one job from the command line.

    python -m weft JOB BASE_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name (``mutual_friend_counts``, ``inverted_index``, ...),
BASE_DIR the folder holding the input tables. With ``--out`` the result is
written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from weft.plans import (clustering, graph, matrix, messages, profiles, recommender, reviews,
                        text_index)
from weft.session import build_session
from weft.streaming import jobs as streams

MODULES = [graph, profiles, reviews, text_index, matrix, messages, clustering, recommender, streams]


def find_job(name: str):
    """The public function ``name`` of a plan or streaming module taking
    ``(spark, base_dir, ...)``."""
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if (inspect.isfunction(fn) and not name.startswith("_")
                and fn.__module__ == mod.__name__):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m weft", description=__doc__.split("\n")[0])
    p.add_argument("job")
    p.add_argument("base_dir")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    args = p.parse_args(argv)
    fn = find_job(args.job)
    spark = build_session(f"weft-{args.job}", master=args.master)
    df = fn(spark, args.base_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
