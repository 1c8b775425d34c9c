"""Run one job from the command line and write its result.

    python -m lodestone capital_raises.raise_kpis /data/tables /out/raise_kpis
    python -m lodestone --list

The job is `<module>.<name>` for a `<name>_job(spark, root)` function in `lodestone.plans`
(or `lodestone.streaming`); its result is written as Parquet to the output folder.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from lodestone import plans, streaming
from lodestone.session import build_session


def available_jobs() -> dict[str, object]:
    jobs = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                if attr.endswith("_job") and callable(getattr(module, attr)):
                    jobs[f"{info.name}.{attr[:-4]}"] = getattr(module, attr)
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m lodestone", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="<module>.<name>, e.g. capital_raises.raise_kpis")
    parser.add_argument("root", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for jobs that write tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not (args.root and args.out):
        parser.error("job, root and out are required")
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    jobs[args.job](spark, args.root).write.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
