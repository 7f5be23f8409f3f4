"""Run one job from the command line.

    python -m casaflow JOB BASE_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

JOB is a job name from ``casaflow.plans`` (for example ``top_ten_apartments``
or ``weekly_market_summary``); ``python -m casaflow --list`` prints them.
With ``--out`` the result is written there as Parquet; otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import json

from casaflow.plans import cleaning, comparables, crawl, history, lifecycle, market, modelling, reconciliation, refresh, trade_offs
from casaflow.session import job_session

MODULES = (history, cleaning, market, comparables, lifecycle, crawl, reconciliation, modelling, refresh, trade_offs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def parameter(text: str):
    """A parameter's value: numbers, lists and other JSON by their type, anything else as text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="casaflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], help="job parameter as NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    kwargs = {name: parameter(value) for name, value in (p.split("=", 1) for p in args.param)}
    spark = job_session()
    df = table[args.job](spark, args.base_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
