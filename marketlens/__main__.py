"""Command line: run one job on a folder of raw tables.

    python -m marketlens list
    python -m marketlens kpi_monthly /data/tables --show 20
    python -m marketlens anomaly_detection /data/tables --out /data/out/anomalies
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ("marts", "quality", "customers", "anomalies", "reports", "questions", "delivery_model", "labels",
               "knowledge", "weekly", "export", "refresh", "streams")


def jobs() -> dict:
    found = {}
    for mod in JOB_MODULES:
        m = importlib.import_module(f"marketlens.plans.{mod}")
        for name in dir(m):
            fn = getattr(m, name)
            code = getattr(fn, "__code__", None)
            returns = str(getattr(fn, "__annotations__", {}).get("return", ""))
            if code is not None and not name.startswith("_") and code.co_varnames[:2] == ("spark", "folder") \
                    and "DataFrame" in returns:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="marketlens", description="Run a marketlens job on a folder of raw tables.")
    p.add_argument("job", help="job name, or 'list'")
    p.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    p.add_argument("--show", type=int, default=0, help="print this many result rows")
    p.add_argument("--out", default=None, help="write the result as Parquet to this folder")
    a = p.parse_args(argv)
    registry = jobs()
    if a.job == "list":
        print("\n".join(sorted(registry)))
        return
    if a.job not in registry or not a.folder:
        p.error("unknown job or missing folder; use 'list'")
    from marketlens.session import build_session

    spark = build_session(a.master)
    df = registry[a.job](spark, a.folder)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    if a.show:
        df.show(a.show, truncate=False)
    if not a.out and not a.show:
        print(df.count(), "rows")


if __name__ == "__main__":
    main()
