"""Command-line entry points for the four batch jobs and the generators.

    python -m tessera.cli spatial-join --input DIR [--input DIR ...] --output DIR [--overwrite]
    python -m tessera.cli kmeans --points DIR (--seeds FILE_NAME | --seed-path FILE) --output DIR [--resume]
    python -m tessera.cli json-min-max --input DIR --output DIR
    python -m tessera.cli outliers --input DIR --output DIR --radius 10 --k 3 [--overwrite]
    python -m tessera.cli generate {points,rectangles,customers,transactions} --n N --seed S --output DIR

Input folders hold text files; file names are taken relative to the folder,
so point files live under ``points/``, rectangle files under ``rects/`` and
seed files under ``seeds/``.  With spark-submit, the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from tessera.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera")
    sub = p.add_subparsers(dest="command", required=True)

    j = sub.add_parser("spatial-join", help="pairs of rectangle and point lines, written as text")
    j.add_argument("--input", action="append", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--quarantine", help="folder for the malformed lines (default: OUTPUT-malformed)")
    j.add_argument("--overwrite", action="store_true")

    k = sub.add_parser("kmeans", help="k-means from a seed file, one folder per step")
    k.add_argument("--points", required=True, help="folder whose points/ files are clustered")
    k.add_argument("--seeds", default="seeds/four.txt", help="seed file name within the folder")
    k.add_argument("--seed-path", help="a seed file anywhere (overrides --seeds)")
    k.add_argument("--output", required=True)
    k.add_argument("--max-steps", type=int, default=6)
    k.add_argument("--resume", action="store_true", help="continue from the last complete step")
    k.add_argument("--overwrite", action="store_true")

    c = sub.add_parser("choose-seeds", help="well-spread starting centroids for kmeans, as a seed file")
    c.add_argument("--points", required=True, help="folder whose points/ files are to be clustered")
    c.add_argument("--output", required=True, help="the seed file to write")
    c.add_argument("--k", type=int, required=True)
    c.add_argument("--seed", type=int, default=42)

    m = sub.add_parser("json-min-max", help="elevation range per Flags from JSON airfield files")
    m.add_argument("--input", required=True)
    m.add_argument("--output", required=True)

    o = sub.add_parser("outliers", help="distance-based outliers of the point files")
    o.add_argument("--input", required=True)
    o.add_argument("--output", required=True)
    o.add_argument("--radius", type=float, required=True)
    o.add_argument("--k", type=int, required=True)
    o.add_argument("--overwrite", action="store_true")

    for files in (j, k, o):
        files.add_argument("--strict", action="store_true", help="stop if any file has a malformed line")

    g = sub.add_parser("generate", help="seeded synthetic table written as headerless lines")
    g.add_argument("table", choices=["points", "rectangles", "customers", "transactions"])
    g.add_argument("--n", type=int)
    g.add_argument("--customers", type=int, default=50_000)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--output", required=True)
    g.add_argument("--overwrite", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"tessera-{args.command}")
    from tessera.plans import jobs
    from tessera.sources import coords, sinks
    from tessera.sources.text_lines import read_text_lines

    if getattr(args, "strict", False):
        inputs = [args.points] if args.command == "kmeans" else args.input
        for path in [inputs] if isinstance(inputs, str) else inputs:
            coords.require_accepted(read_text_lines(spark, path))
    if args.command == "spatial-join":
        jobs.run_spatial_join(spark, args.input, args.output, args.overwrite, args.quarantine)
    elif args.command == "kmeans":
        lines = read_text_lines(spark, args.points)
        seeds = args.seeds
        if args.seed_path:
            folder, name = args.seed_path.rstrip("/").rsplit("/", 1)
            seeds = f"seeds/{name}"
            seed_lines = (read_text_lines(spark, folder).filter(F.col("file_name") == name)
                          .withColumn("file_name", F.lit(seeds)))
            lines = lines.filter(F.col("file_name") != seeds).unionByName(seed_lines)
        if args.resume:
            jobs.resume_kmeans_lines(lines, args.output, args.max_steps, seeds)
        else:
            jobs.kmeans_lines(lines, args.output, seeds, args.max_steps, args.overwrite)
    elif args.command == "choose-seeds":
        jobs.choose_seed_lines(read_text_lines(spark, args.points), args.output, args.k, args.seed)
    elif args.command == "json-min-max":
        jobs.run_json_min_max(spark, args.input, args.output)
    elif args.command == "outliers":
        jobs.run_outliers(spark, args.input, args.output, args.radius, args.k, args.overwrite)
    elif args.command == "generate":
        from tessera.sources import generate as gen
        mode = "overwrite" if args.overwrite else "errorifexists"
        if args.table == "points":
            df, cols = gen.generate_points(spark, args.n or 50_000, args.seed), ["x", "y"]
        elif args.table == "rectangles":
            df = gen.generate_rectangles(spark, args.n or 10_000, args.seed)
            cols = ["x", "y", "height", "width"]
        elif args.table == "customers":
            df = gen.generate_customers(spark, args.n or 50_000, args.seed)
            cols = ["id", "name", "age", "gender", "country_code", "salary"]
        else:
            df = gen.generate_transactions(spark, args.n or 5_000_000, args.customers, args.seed)
            cols = ["trans_id", "cust_id", "total", "num_items", "description"]
        sinks.write_csv_lines(df, cols, args.output, mode=mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
