"""Run a standalone job from the command line or ``spark-submit``.

    python -m harrow.plans.run <job> <tables_dir> <output> [--mode overwrite] [--symbol ABCD] [--size 20] [--needle disk]

``tables_dir`` holds the input tables (``<name>.parquet``); ``output`` is the folder the
job writes. An existing output is refused unless ``--mode overwrite`` asks to replace
it. The session comes from the launcher (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from harrow.plans import logs, mail, market, restatements, signals, tables, text

JOBS = {
    "moving_average": market.run_moving_average,
    "on_balance_volume": market.run_on_balance_volume,
    "peak_close_window": market.run_peak_close_window,
    "dividend_changes": market.run_dividend_changes,
    "total_return_index": market.run_total_return_index,
    "dividend_close_join": market.run_dividend_close_join,
    "dividend_day_closes": market.run_dividend_day_closes,
    "word_count": text.run_word_count,
    "grep_token_count": text.run_grep_token_count,
    "inverted_index": text.run_inverted_index,
    "signals_after_drops": signals.run_signals_after_drops,
    "close_restatements": restatements.run_close_restatements,
    "log_search": logs.run_log_search,
    "log_host_silences": logs.run_log_host_silences,
    "tf_idf": mail.run_tf_idf,
    "mail_search": mail.run_mail_search,
    "state_average": tables.run_state_average,
    "population_totals": tables.run_population_totals,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for the output: errorifexists (default), overwrite, ignore")
    parser.add_argument("--symbol", help="keep this symbol only (exact match)")
    parser.add_argument("--size", type=int, help="rows in a window")
    parser.add_argument("--needle", help="text to search for")
    parser.add_argument("--words", help="search words, separated by spaces")
    parser.add_argument("--minutes", type=int, help="least length of a silence")
    args = parser.parse_args(argv)
    options = {k: v for k in ("symbol", "size", "needle", "words", "minutes") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{' or --'.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"harrow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, args.output, mode=args.mode, **options)
    if isinstance(result, dict):
        print(json.dumps(result))


if __name__ == "__main__":
    main()
