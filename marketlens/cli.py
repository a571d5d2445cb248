"""Run one job and write its result.

    python -m marketlens.cli views.minute_rollup /data/stored /out/rollup --param as_of="2024-04-30 08:00:00"

The job is ``<module>.<function>`` under :mod:`marketlens.jobs`; ``--param``
values are passed as keyword arguments (integers are converted). The result
is written as Parquet (``--format`` for another file format).
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return None if text == "None" else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under marketlens.jobs, e.g. klines.ohlcv_bars")
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, when the session does not name one")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"marketlens.jobs.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"marketlens {args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
