"""Helpers for comparing refreshed tables with a full rebuild by the reference implementations."""

from pathlib import Path


def read_manifests(store):
    """Return the sorted paths of all published manifests in the store."""
    return sorted(Path(store.root).rglob("_manifest.json"))
