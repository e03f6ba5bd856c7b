"""Land, load, check and report on flight-operations events."""

import logging
import sys
from collections.abc import Sequence

from tarmac.cli.arguments import build_parser
from tarmac.cli.commands import REFUSED, SUCCEEDED, UsageError
from tarmac.jobs.repair import RepairValidationError
from tarmac.runtime.files import UnsafeFileSystem
from tarmac.runtime.lease import AlreadyRunning
from tarmac.runtime.session import build_session
from tarmac.sources.store import ConcurrentModificationError, Store

EXPECTED_ERRORS = (
    AlreadyRunning,
    ConcurrentModificationError,
    FileExistsError,
    FileNotFoundError,
    UnsafeFileSystem,
    RepairValidationError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if runs, batches or checks failed, 2 if it was rejected."""
    options = build_parser(__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarmac").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    spark = build_session(options.master)
    store = (
        Store.fork(spark, options.store)
        if options.dry_run
        else Store(spark, options.store)
    )
    try:
        return options.command(store, options) or SUCCEEDED
    except EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return REFUSED
