"""Command line entry for the batch jobs.

    spark-submit --py-files tallyline.zip tallyline/cli.py word-count INPUT OUTPUT [--format text]
    python -m tallyline.cli host-mean INPUT OUTPUT --master local[8]

INPUT is a Parquet line table (``file, offset, line``) or, with
``--format text``, a text file or folder of text files. OUTPUT must not
exist.
"""

from __future__ import annotations

import argparse

from tallyline.plans import jobs
from tallyline.session import build_session

JOBS = {
    "word-count": jobs.run_word_count,
    "word-count-in-mapper": jobs.run_word_count_in_mapper,
    "host-mean": jobs.run_host_mean,
    "host-mean-of-means": jobs.run_host_mean_of_means,
    "pair-frequencies": jobs.run_pair_frequencies,
    "stripe-frequencies": jobs.run_stripe_frequencies,
    "hybrid-stripes": jobs.run_hybrid_stripes,
    "request-table": jobs.run_request_table,
    "word-index": jobs.run_word_index,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"tallyline-{args.job}", master=args.master)
    JOBS[args.job](spark, args.input, args.output, input_format=args.format)


if __name__ == "__main__":
    main()
