"""Logging and timing for job steps."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start and end of a block or function. Exceptions are logged and re-raised."""
    log.info("%s started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", name, error)
        raise
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
