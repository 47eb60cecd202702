"""Run one query from the command line.

    python -m wardstat list
    python -m wardstat run QUERY --input DIR [--output DIR] [--rows N]

``run`` builds the query over the landed tables in DIR and either shows
its first rows or writes the whole result as Parquet to the output folder.
"""

from __future__ import annotations

import argparse
import inspect

from wardstat import jobs


def available() -> dict:
    """Queries are the public functions of ``wardstat.jobs`` taking
    (spark, base_dir, ...)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardstat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--input", required=True, help="folder with the landed Parquet tables")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(name + (f"  {doc[0]}" if doc else ""))
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see `python -m wardstat list`")
    from wardstat.session import build_session

    spark = build_session(args.master)
    df = queries[args.query](spark, args.input)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
