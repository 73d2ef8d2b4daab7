"""Command line: run one job over a folder of tables and save or show its result.

    python -m snapmart refresh_warehouse /data/ratings --output-dir /warehouse
    python -m snapmart best_rated_club /data/warehouse --show 5
    python -m snapmart clean_snapshots /data/ratings --save /exports/clean --format csv
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from snapmart.plans import analytics, checks, loading, market, merge, players
from snapmart.session import OUTPUT_DIR_CONF
from snapmart.sources.csv import write_csv
from snapmart.streaming import clean_stream, latest_rows

COMMANDS = {
    "clean_snapshots": players.clean_snapshots,
    "clean_csv_files": loading.clean_csv_files,
    "unreadable_values": players.unreadable_values,
    "find_conflicts": players.attribute_conflicts,
    "duplicate_snapshot_keys": players.duplicate_snapshot_keys,
    "body_type_counts": players.body_type_counts,
    "build_star": loading.build_star,
    "refresh_warehouse": loading.refresh_warehouse,
    "overwrite_staging": loading.overwrite_staging,
    "write_clean_csv": loading.write_clean_csv,
    "reset_schema": loading.reset_schema,
    "merge_export_into_warehouse": merge.merge_export_into_warehouse,
    "check_primary_key": checks.check_primary_key,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_column_lengths": checks.check_column_lengths,
    "duplicate_club_names": checks.duplicate_club_names,
    "top_value_increase": analytics.top_value_increase,
    "top_total_wage": analytics.top_total_wage,
    "longest_club_tenure": analytics.longest_club_tenure,
    "heaviest_nation": analytics.heaviest_nation,
    "best_rated_club": analytics.best_rated_club,
    "club_rating_table": analytics.club_rating_table,
    "avg_weight_by_nation": analytics.avg_weight_by_nation,
    "club_moves": analytics.club_moves,
    "nation_value_summary": market.nation_value_summary,
    "club_squad_value": market.club_squad_value,
    "rating_progression_by_age": market.rating_progression_by_age,
    "estimate_fair_value": market.estimate_fair_value,
    "stream_latest_rating_rows": latest_rows.stream_latest_rating_rows,
    "stream_clean_snapshots": clean_stream.stream_clean_snapshots,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m snapmart", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(COMMANDS))
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet (or .csv for clean_csv_files) per input table")
    parser.add_argument("--output-dir", help="root for tables written by the job")
    parser.add_argument("--save", help="folder to save the job's result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"snapmart {args.job}").getOrCreate()
    if args.output_dir:
        spark.conf.set(OUTPUT_DIR_CONF, args.output_dir)
    result = COMMANDS[args.job](spark, args.tables_dir)
    if args.save:
        if args.format == "csv":
            write_csv(result, args.save)
        else:
            result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
