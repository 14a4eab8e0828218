"""Command line: ``python -m warcweave <job> <input> <output>``.

Jobs: ``crawl`` (SequenceFiles per route under ``<output><epoch ms>``), ``crawl-table`` (Parquet
partitioned by route), ``folder`` (``(path,text)`` text lines) and ``folder-table`` (Parquet).
Both paths are required; nothing runs when one is missing.
"""

from __future__ import annotations

import argparse
import sys

JOBS = ("crawl", "crawl-table", "folder", "folder-table")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="warcweave", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing table")
    parser.add_argument("--max-chars", type=int, default=100_000, help="folder jobs: text limit")
    args = parser.parse_args(argv)
    if not args.input or not args.output:
        raise ValueError("usage: warcweave <job> <input> <output>")

    from warcweave.plans import jobs
    from warcweave.session import build_session

    spark = build_session()
    if args.job == "crawl":
        jobs.crawl_to_sequence_files(spark, args.input, args.output)
    elif args.job == "crawl-table":
        jobs.crawl_to_route_table(spark, args.input, args.output, overwrite=args.overwrite)
    elif args.job == "folder":
        jobs.folder_to_text_lines(spark, args.input, args.output, max_chars=args.max_chars)
    else:
        jobs.folder_to_text_table(spark, args.input, args.output, overwrite=args.overwrite, max_chars=args.max_chars)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
