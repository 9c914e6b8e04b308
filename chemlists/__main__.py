"""Command line: ``python -m chemlists <job> <tables_dir> [--output DIR] [--show N]``.

Runs one job over a folder of stored tables. Jobs that write take their
output folder from ``--output`` (default: under ``spark.checkpoint.dir``);
the job's returned rows are shown, or written as Parquet with ``--save``.
"""

from __future__ import annotations

import argparse
import inspect

from chemlists.plans import envelopes, eu_lists, exploration, exports, kr_lists, landing, pdf_lists, registry, substances
from chemlists.session import build_session
from chemlists.streaming import landed_files, xml_exports

MODULES = (exploration, registry, substances, landing, pdf_lists, eu_lists, kr_lists, envelopes, exports,
           landed_files, xml_exports)


def jobs() -> dict:
    """Every public ``job(spark, tables_dir, ...)`` function of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m chemlists", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="output folder for jobs that write")
    parser.add_argument("--save", help="write the returned rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(f"chemlists-{args.job}", master=args.master)
    fn = available[args.job]
    kwargs = {}
    if args.output and "output_dir" in inspect.signature(fn).parameters:
        kwargs["output_dir"] = args.output
    result = fn(spark, args.tables_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
