"""Run one job: `python -m pavemap <job> <data_dir> [--out DIR] [--show N]`.

`data_dir` holds the input tables as `<table>.parquet`; outputs go below
`--out` (default: the session's spark.pavemap.outputDir or spark.checkpoint.dir).
"""

import argparse

from pyspark.sql import SparkSession

from pavemap.jobs import JOBS


def main(argv=None):
    ap = argparse.ArgumentParser(prog="pavemap")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("data_dir")
    ap.add_argument("--out", help="shared output folder")
    ap.add_argument("--show", type=int, default=20, help="rows to print (0: count only)")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"pavemap-{args.job}").getOrCreate()
    if args.out:
        spark.conf.set("spark.pavemap.outputDir", args.out)
    df = JOBS[args.job](spark, args.data_dir)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
