"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph is hashed and inserted into three cells of a small table (IBLT). Subtracting the
tables of two versions cancels their shared paragraphs, regardless of document length. Peeling
recovers the digest from each pure (single-entry) cell and removes it from its other cells,
exposing more pure cells. If peeling stalls, the diff is too large and larger tables are built.

A paragraph is a non-empty line. Paragraph order is ignored, but duplicates are counted.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, arrow_udf, split, transform, xxhash64

from hitledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    find_run_starts,
    struct_array,
)
from hitledger.llm.corpus import text_or_empty

DEFAULT_CELLS = 24

_GROWTH_FACTOR = 4
_CELLS_PER_ENTRY = 3
# Cell fields are sums that wrap on overflow. ``repeat`` distinguishes duplicate paragraphs.
_CELL_DTYPE = np.dtype(
    [("count", "<i4"), ("digest", "<i8"), ("repeat", "<i4"), ("check", "<i4")]
)
_PAYLOAD_FIELDS = ("digest", "repeat", "check")
_CHANGES_SCHEMA = "removed array<bigint>, added array<bigint>, likeness double"


class _PeelResult(NamedTuple):
    """A success flag per table, plus the row indices and entries of fully peeled tables."""

    complete: np.ndarray
    rows: np.ndarray
    entries: np.ndarray


def split_paragraphs(text: Column | str) -> Column:
    """Split text into non-empty lines. Null text produces an empty array."""
    return array_remove(split(text_or_empty(text), "\n"), "")


def paragraph_digests(text: Column | str) -> Column:
    """Return each paragraph's ``xxhash64`` digest, which identifies it in comparison results."""
    return transform(split_paragraphs(text), lambda paragraph: xxhash64(paragraph))


def with_fingerprint(docs: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Add ``fingerprint``, the Base64 IBLT of ``text``. Its length depends only on ``cells``."""
    _validate_cell_count(cells)

    def compute_fingerprints(digests: pa.Array) -> pa.Array:
        return _encode_fingerprints(_build_tables(_entries(digests), cells))

    return docs.withColumn(
        "fingerprint",
        arrow_udf(compute_fingerprints, "string")(paragraph_digests("text")),
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their fingerprints, which must be the same size.

    Returns a struct with the sorted digests of ``removed`` and ``added`` paragraphs, and
    ``likeness``, the Jaccard similarity of the paragraphs (1 for two empty texts). The struct
    is null if either fingerprint is null or too small to decode the diff.
    """

    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        is_valid = np.asarray(old_batch.is_valid()) & np.asarray(new_batch.is_valid())
        old_tables, new_tables = np.split(
            _decode_fingerprints(pa.concat_arrays([old_batch, new_batch])), 2
        )
        result = _peel(_subtract_tables(old_tables, new_tables))
        changes = _summarise_changes(
            [result], old_tables["count"].sum(axis=1) // _CELLS_PER_ENTRY
        )
        null_mask = pa.array(~(is_valid & result.complete))
        return pa.StructArray.from_arrays(
            list(changes.values()), list(changes), mask=null_mask
        )

    return arrow_udf(compare, _CHANGES_SCHEMA)(old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Fingerprint and diff two texts, retrying with larger tables until peeling succeeds.

    Returns the ``compare_fingerprints`` struct extended with ``old_fingerprint`` and
    ``new_fingerprint`` (both of size ``cells``) and ``cells_needed`` (the final table size).
    The struct is never null, because null text is treated as an empty string.
    """
    _validate_cell_count(cells)

    def compare(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        versions = _entries(old_digests), _entries(new_digests)
        tables = [_build_tables(version, cells) for version in versions]
        old_fingerprint, new_fingerprint = map(_encode_fingerprints, tables)
        pending, peel_results = np.arange(len(old_digests)), []
        cells_needed = np.full(len(pending), cells)
        max_cells = _GROWTH_FACTOR**4 * (
            versions[0].lengths + versions[1].lengths + 1000 + cells
        )
        while True:
            result = _peel(_subtract_tables(*tables))
            peel_results.append(result._replace(rows=pending[result.rows]))
            pending = pending[~result.complete]
            if not len(pending):
                break
            cells_needed[pending] *= _GROWTH_FACTOR
            if (cells_needed[pending] > max_cells[pending]).any():
                raise RuntimeError(
                    "Peeling failed in a table far larger than its entries need"
                )
            tables = [
                _build_tables(version.take(pending), cells_needed.max())
                for version in versions
            ]
        return struct_array(
            **_summarise_changes(peel_results, versions[0].lengths),
            old_fingerprint=old_fingerprint,
            new_fingerprint=new_fingerprint,
            cells_needed=cells_needed,
        )

    schema = f"{_CHANGES_SCHEMA}, old_fingerprint string, new_fingerprint string, cells_needed bigint"
    return arrow_udf(compare, schema)(paragraph_digests(old), paragraph_digests(new))


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _CELLS_PER_ENTRY:
        raise ValueError(f"cells must be a positive multiple of {_CELLS_PER_ENTRY}")


def _entries(digest_lists: pa.ListArray) -> Ragged:
    """Convert each paragraph digest to an IBLT entry, represented as a pure cell."""
    digests = Ragged.from_arrow(digest_lists)
    entries = np.ones(len(digests.values), _CELL_DTYPE)
    entries["digest"] = digests.values[np.lexsort((digests.values, digests.rows))]
    run_starts = find_run_starts(digests.rows, entries["digest"])
    entries["repeat"] = Ragged.ranges(
        0 * run_starts, np.diff(run_starts, append=len(entries))
    ).values
    entries["check"] = _hash_entries(entries).astype(np.int32)
    return digests.holding(entries)


def _hash_entries(entries: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(entries["digest"].astype(np.uint64)) + entries["repeat"].astype(np.uint64)
    )


def _add_entries(
    tables: np.ndarray, rows: np.ndarray, entries: np.ndarray, signs: np.ndarray
) -> None:
    """Add each entry, multiplied by its sign, to one cell in each of its row's three subtables."""
    subtable_size = tables.shape[1] // _CELLS_PER_ENTRY
    hashes = _hash_entries(entries)
    for subtable in range(_CELLS_PER_ENTRY):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        indices = (
            rows * tables.shape[1]
            + subtable * subtable_size
            + (hashes % subtable_size).astype(np.int64)
        )
        np.add.at(tables.reshape(-1)["count"], indices, signs)
        for field in _PAYLOAD_FIELDS:
            np.add.at(tables.reshape(-1)[field], indices, entries[field] * signs)


def _build_tables(entries: Ragged, cells: int) -> np.ndarray:
    tables = np.zeros((len(entries), cells), _CELL_DTYPE)
    _add_entries(tables, entries.rows, entries.values, entries.values["count"])
    return tables


def _subtract_tables(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = np.empty_like(old)
    for field in _CELL_DTYPE.names:
        difference[field] = old[field] - new[field]
    return difference


def _peel(tables: np.ndarray) -> _PeelResult:
    """Peel as many entries as possible, in place. A recovered entry's ``count`` is its sign."""
    all_rows = [np.empty(0, np.int64)]
    all_entries = [np.empty(0, _CELL_DTYPE)]
    # Barring a checksum collision, a table yields at most one entry per cell.
    for _ in range(tables.shape[1]):
        rows, columns = np.nonzero(np.abs(tables["count"]) == 1)
        entries = tables[rows, columns]
        for field in _PAYLOAD_FIELDS:
            entries[field] *= entries["count"]
        hashes = _hash_entries(entries)
        pure_indices = np.flatnonzero(hashes.astype(np.int32) == entries["check"])
        if not len(pure_indices):
            break
        pure_indices = pure_indices[
            np.lexsort((hashes[pure_indices], rows[pure_indices]))
        ]
        pure_indices = pure_indices[
            find_run_starts(rows[pure_indices], hashes[pure_indices])
        ]
        _add_entries(
            tables,
            rows[pure_indices],
            entries[pure_indices],
            -entries["count"][pure_indices],
        )
        all_rows.append(rows[pure_indices])
        all_entries.append(entries[pure_indices])
    is_complete = ~tables.view(np.uint8).any(axis=1)
    rows = np.concatenate(all_rows)
    entries = np.concatenate(all_entries)
    return _PeelResult(is_complete, rows[is_complete[rows]], entries[is_complete[rows]])


def _summarise_changes(
    peel_results: list[_PeelResult], old_sizes: np.ndarray
) -> dict[str, pa.Array]:
    rows = np.concatenate([result.rows for result in peel_results])
    entries = np.concatenate([result.entries for result in peel_results])
    order = np.lexsort((entries["digest"], rows))
    lengths = np.bincount(rows, minlength=len(old_sizes))
    digests = Ragged.from_lengths(entries["digest"][order], lengths)
    removed, added = (
        digests.where(entries["count"][order] == sign) for sign in (1, -1)
    )
    intersection = old_sizes - removed.lengths
    union = old_sizes + added.lengths
    similarity = np.divide(
        intersection, union, out=np.ones(len(union)), where=union > 0
    )
    return dict(
        removed=removed.to_arrow(),
        added=added.to_arrow(),
        likeness=pa.array(similarity),
    )


def _encode_fingerprints(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    """Decode equal-sized fingerprints into tables. A null decodes to an empty table."""
    tables = [base64.b64decode(text) for text in fingerprints.drop_null().to_pylist()]
    cell_counts = {len(table) // _CELL_DTYPE.itemsize for table in tables} or {
        DEFAULT_CELLS
    }
    if len(cell_counts) > 1:
        raise ValueError(
            f"Fingerprints of {sorted(cell_counts)} cells cannot be compared"
        )
    result = np.zeros((len(fingerprints), cell_counts.pop()), _CELL_DTYPE)
    is_valid = np.asarray(fingerprints.is_valid())
    result[is_valid] = np.frombuffer(b"".join(tables), _CELL_DTYPE).reshape(
        -1, result.shape[1]
    )
    return result
