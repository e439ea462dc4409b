"""Run one job from the command line: `python -m siftwell JOB DATA_DIR`. Without arguments it lists the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from siftwell.jobs.registry import JOBS
from siftwell.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or write its result."""
    parser = argparse.ArgumentParser(prog="siftwell", description=__doc__)
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder with the application's tables",
    )
    parser.add_argument(
        "--out-dir",
        help="where a job that writes keeps its tables; give it again to continue",
    )
    parser.add_argument(
        "--result",
        help="write the result as Parquet to this new folder instead of showing its start",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = JOBS[args.job]
    if args.data_dir is None:
        parser.error("a job needs DATA_DIR")
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --out-dir")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siftwell").setLevel(logging.INFO)
    result_df = job(
        get_session(),
        args.data_dir,
        **({"out_dir": args.out_dir} if args.out_dir else {}),
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
