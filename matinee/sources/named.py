"""Resolve the source names of the small and big datasets to folders under a data root."""

from posixpath import join

RAW_SOURCES = {"raw_small": "raw_small", "raw_big": "raw_big"}
PROCESSED_SOURCES = {
    "processed_small": "processed/small",
    "processed_big": "processed/big",
}


def _resolve(root: str, source: str, source_paths: dict[str, str]) -> str:
    if source not in source_paths:
        raise ValueError(
            f"unknown source {source!r}: choose {' or '.join(source_paths)}"
        )
    return join(root, source_paths[source])


def raw_folder(root: str, source: str) -> str:
    """Return the folder for a raw source, raising `ValueError` for any other name."""
    return _resolve(root, source, RAW_SOURCES)


def processed_folder(root: str, source: str) -> str:
    """Return the folder for a processed source, raising `ValueError` for any other name."""
    return _resolve(root, source, PROCESSED_SOURCES)


def processed_source(raw_source: str) -> str:
    """Return the name of a raw source's processed (cleaned and split) counterpart."""
    return raw_source.replace("raw_", "processed_")
