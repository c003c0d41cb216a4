"""Command-line interface with one subcommand per job."""

import logging
import sys
from collections.abc import Sequence

from tallymart.cli.arguments import build_parser
from tallymart.session import build_session

logger = logging.getLogger("tallymart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job in a dedicated Spark session. Return 0 on success, or 1 after logging an error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tallymart {args.command}", dict(args.conf))
    try:
        args.run(spark, args)
    except Exception as error:
        logger.exception("The job failed")
        print(f"tallymart {args.command} failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0
