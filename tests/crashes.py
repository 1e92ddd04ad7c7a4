"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_in(target):
    """Patch the dotted name ``target`` to raise ``SimulatedCrash``; assert the block raises it."""
    with patch(target, side_effect=SimulatedCrash), pytest.raises(SimulatedCrash):
        yield


def delete_last_commit(checkpoint):
    """Delete each query's latest commit file to simulate a crash between batch write and commit."""
    for commits_dir in Path(urlsplit(checkpoint).path).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def evict_cached_blocks(spark):
    """Unpersist all RDDs to simulate executor loss, forcing cached DataFrames to be recomputed."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
