"""Command line: run a named job, the six reports, or build the clean tables.

    python -m tokenflow list
    python -m tokenflow job supply_and_holders --data /data/ledger --out /data/out/supply
    python -m tokenflow job stream_daily_supply --data /data/ledger --out /data/out/daily --state /data/state
    python -m tokenflow reports --data /data/ledger --out /data/reports --token ORBT --quote WETH
    python -m tokenflow clean --data /data/ledger --out /data/clean
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from dataclasses import replace

from tokenflow.plans.catalog import JOBS
from tokenflow.plans.context import DEFAULT_PARAMS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    job = sub.add_parser("job", help="run one named job and write its result as Parquet")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--data", required=True, help="folder of raw tables")
    job.add_argument("--out", required=True, help="output folder")
    job.add_argument("--state", default=None, help="shared folder that a stream, upsert or refresh resumes from")
    rep = sub.add_parser("reports", help="write the six reports")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--as-of", default=None, help="last day of the reports (default: today, UTC)")
    rep.add_argument("--token", default=DEFAULT_PARAMS.token_symbol, help="symbol of the studied token")
    rep.add_argument("--quote", default=DEFAULT_PARAMS.quote_symbol, help="symbol of the asset it trades against")
    rep.add_argument("--chain", default=DEFAULT_PARAMS.chain, help="chain whose metadata names both")
    rep.add_argument("--clean", default=None, help="folder of clean tables to read events from")
    cln = sub.add_parser("clean", help="ingest the event tables into clean, day-partitioned tables")
    cln.add_argument("--data", required=True)
    cln.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    options = {}
    if args.command == "job" and args.state:
        if "state_dir" not in inspect.signature(JOBS[args.name]).parameters:
            parser.error(f"{args.name} keeps no state")
        options["state_dir"] = args.state

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from tokenflow.session import build_session

    spark = build_session()
    if args.command == "job":
        JOBS[args.name](spark, args.data, **options).write.mode("overwrite").parquet(args.out)
    elif args.command == "reports":
        from tokenflow.plans.reports import run_all_reports

        params = replace(DEFAULT_PARAMS, token_symbol=args.token, quote_symbol=args.quote, chain=args.chain,
                         weighted_pool_label=args.token)
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date()
        for name, path in run_all_reports(spark, args.data, args.out, as_of, params, args.clean).items():
            print(f"{name}\t{path}")
    else:
        from tokenflow.plans.warehouse import build_clean_tables

        for name, path in build_clean_tables(spark, args.data, args.out).items():
            print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
