"""Failure injection and scan tracking for jobs. Tests run concurrently, so each hook is scoped to one folder."""

from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrameReader

from wattloom.errors import ValidationError
from wattloom.sources.store import Store

_refused, _watched = set(), {}
_release = Store._release
_load = DataFrameReader.load


def _release_unless_blocked(store, name, *more):
    if (store.root, name) in _refused:
        raise ValidationError(f"{name} was not published")
    return _release(store, name, *more)


def _load_with_tracking(reader, *arguments, **options):
    df = _load(reader, *arguments, **options)
    for folder, scanned_files in list(_watched.items()):
        if f"{folder}/" in str(arguments) and "modificationTime" not in df.columns:
            scanned_files.extend([Path(urlparse(uri).path) for uri in df.inputFiles()])
    return df


Store._release, DataFrameReader.load = _release_unless_blocked, _load_with_tracking


@contextmanager
def fail_on_publish(store, table):
    """Raise ``ValidationError`` when a job tries to publish ``table`` to ``store``."""
    _refused.add((store.root, table))
    try:
        yield
    finally:
        _refused.remove((store.root, table))


@contextmanager
def track_scanned_files(folder):
    """Collect the input files of every scan under ``folder`` created in the block, listing each once per scan."""
    try:
        yield _watched.setdefault(folder, [])
    finally:
        del _watched[folder]
