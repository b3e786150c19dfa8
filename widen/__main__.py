"""Command-line jobs: ``python -m widen build|export|validate ...`` (or the same
arguments after ``spark-submit widen/__main__.py``).

* ``build ROOT OUT [--limit N]`` rebuilds both published datasets from the source
  tables under ROOT into OUT and prints their row counts. ROOT may be a ``jdbc:`` address; user,
  password and driver then come from the properties file that ``--connection`` names
  (``name=value`` lines), so that no credential stands on the command line.
* ``export ROOT OUT [--sep |]`` writes the wide dataset as a CSV search feed.
* ``validate ROOT`` prints the data-quality report of the source tables.

The session comes from ``SparkSession.builder`` so cluster settings passed to
``spark-submit`` apply; partition sizes are derived from the input size. Run inside
an existing session, the jobs keep that session's settings and leave it running.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from widen.plans import build, quality
from widen.session import RECOMMENDED_CONF, apply_settings, input_bytes, partition_settings
from widen.sources.jdbc import Connection
from widen.sources.tables import JdbcSources, Sources


def read_properties(path: str | None) -> dict[str, str]:
    """The ``name=value`` lines of a file; blank lines and lines starting with ``#`` are skipped."""
    if path is None:
        return {}
    with open(path, encoding="utf-8") as lines:
        pairs = [line.strip().split("=", 1) for line in lines if line.strip() and not line.lstrip().startswith("#")]
    return {name.strip(): value.strip() for name, value in pairs}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="widen")
    sub = parser.add_subparsers(dest="job", required=True)
    b = sub.add_parser("build", help="rebuild the wide link and ortholog mapping datasets")
    b.add_argument("root")
    b.add_argument("out")
    b.add_argument("--limit", type=int, default=-1, help="rows per dataset; negative means all")
    b.add_argument("--connection", help="properties file for a database: user, password, driver")
    b.add_argument("--splits", type=int, default=8, help="parallel reads of each database table")
    e = sub.add_parser("export", help="write the wide link dataset as a CSV search feed")
    e.add_argument("root")
    e.add_argument("out")
    e.add_argument("--sep", default="|")
    v = sub.add_parser("validate", help="data-quality report of the source tables")
    v.add_argument("root")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"widen-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    from_database = args.root.startswith("jdbc:")
    if existing is None and not from_database:
        cores = spark.sparkContext.defaultParallelism
        apply_settings(spark, partition_settings(input_bytes(spark, [args.root]), cores))

    if args.job == "build" and from_database:
        src = JdbcSources(spark, Connection(args.root, read_properties(args.connection)), args.splits)
        build.build_from_sources(src, args.out, limit=args.limit).show(truncate=False)
    elif args.job == "build":
        build.build_gene_link_datasets(spark, args.root, args.out, limit=args.limit).show(truncate=False)
    elif args.job == "export":
        feed = build.export_search_feed(spark, args.root, args.out, args.sep)
        print(f"wrote {feed.count()} rows to {args.out}")
    else:
        quality.validate_source_tables(Sources(spark, args.root)).orderBy(
            "table_name", "check_name", "column_name").show(200, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
