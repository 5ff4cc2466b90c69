"""Track CSV quote state across the lines of a file split.

Each line has flags for whether it ends inside a quoted field when it starts outside one (``opens``) and when it
starts inside one (``stays``). Lines within a ``split`` must arrive in file order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def scan_quote_state(
    lines: pa.RecordBatch, starts_in_quote: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether a quote is open before each line and after the last, and a mask of lines that start a record."""
    opens, stays_open, is_blank = (
        np.asarray(lines[name]) for name in ("opens", "stays", "is_blank")
    )
    # Each line resets the state to a fixed value, toggles it, or leaves it unchanged.
    is_reset = np.append(True, opens == stays_open)
    n_toggles = np.cumsum(np.append(False, opens & ~stays_open))
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    in_quote = np.append(starts_in_quote, opens)[last_reset] ^ (
        (n_toggles - n_toggles[last_reset]) % 2 == 1
    )
    return in_quote, ~in_quote[:-1] & ~is_blank


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = [0, *(np.flatnonzero(np.diff(batch["split"])) + 1), len(batch)]
            yield from (batch[start:stop] for start, stop in pairwise(bounds))

    return groupby(slice_by_split(), lambda lines: lines["split"][0].as_py())


def summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and count of record starts, for both initial states (unquoted, quoted)."""
    for _, split_batches in _group_by_split(batches):
        ends_in_quote, n_started = [False, True], [0, 0]
        for lines in split_batches:
            for state in range(2):
                in_quote, starts_record = scan_quote_state(lines, ends_in_quote[state])
                ends_in_quote[state], n_started[state] = bool(in_quote[-1]), n_started[
                    state
                ] + int(starts_record.sum())
        split_info = lines.select(["file_id", "first_byte", "split"])[:1]
        summary = split_info.append_column("ends_inside", pa.array([ends_in_quote]))
        yield summary.append_column("n_started", pa.array([n_started]))


def join_lines(
    batches: Iterable[pa.RecordBatch], initial_states: Mapping[int, tuple[bool, int]]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into one numbered ``fragment`` per record, skipping blank lines between records.

    ``initial_states`` maps each split to whether it starts inside a quote and how many records precede it in the file.
    """
    for split, split_batches in _group_by_split(batches):
        starts_in_quote, record_offset = initial_states[split]
        for batch_no, lines in enumerate(split_batches):
            in_quote, starts_record = scan_quote_state(lines, starts_in_quote)
            in_record = starts_record | in_quote[:-1]
            record_ids, starts = np.unique(
                (record_offset - 1 + np.cumsum(starts_record))[in_record],
                return_index=True,
            )
            record_lines = lines.filter(in_record)
            grouped = pa.ListArray.from_arrays(
                np.append(starts, len(record_lines)), record_lines["line"]
            )
            yield pa.record_batch(
                {
                    **{
                        name: record_lines[name].take(starts)
                        for name in ("file_id", "first_byte")
                    },
                    "batch_no": np.full(len(record_ids), batch_no),
                    "record_no": record_ids,
                    "fragment": pc.binary_join(grouped, "\n"),
                    "continues": ~starts_record[in_record][starts],
                }
            )
            starts_in_quote = in_quote[-1]
            record_offset = record_offset + starts_record.sum()
