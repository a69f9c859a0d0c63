"""Hashed token windows used to match documents against benchmark items.

Each text has three views: verbatim, with unambiguous names as slots, and with every capitalised word that
might be a name as a slot. Each view has its own windows, and each window records the token range it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barcube.llm.arrays import (
    chain,
    list_array,
    mix64,
    offsets,
    ragged_indices,
    struct_array,
    window_hashes,
)
from barcube.llm.templates import TemplateView, Templates

VERBATIM, SURE_NAMES, POSSIBLE_NAMES = range(3)
WINDOWS_SCHEMA = "array<struct<hash: long, reading: long, position: long, first: long, last: long, slots: array<long>>>"
ITEM_SCHEMA = f"struct<template: long, text_tokens: long, widths: array<long>, windows: {WINDOWS_SCHEMA}>"


class _WindowBatch(NamedTuple):
    """Windows and their start offsets in the concatenated tokens of all texts."""

    windows: pa.StructArray
    starts: np.ndarray


def item_windows(items: Templates, width: int, min_width: int) -> pa.StructArray:
    """Return each item's full `template` hash, token count, `windows` and window `widths`.

    An item shorter than `width` yields a single window. One shorter than `min_width` is matched as a whole
    line and reported with width 0. The `POSSIBLE_NAMES` view is only reliable for full-width windows.
    """
    views = items.readings()
    token_counts = items.tokens.counts
    batches = [
        _extract_short_lines(
            items, items.tokens.bounds, min_width, lambda hashes: np.arange(len(hashes))
        )
    ]
    widths = []
    for view_id, view in enumerate(views):
        item_widths = np.diff(view.bounds).clip(max=width)
        for size in range(width if view_id == POSSIBLE_NAMES else min_width, width + 1):
            batches.append(
                _extract_windows(
                    items,
                    view_id,
                    view,
                    size,
                    lambda _: np.flatnonzero(item_widths[view.text_of] == size),
                )
            )
        widths.append(
            np.where(
                item_widths >= min_width,
                item_widths,
                np.where(token_counts < min_width, 0, width),
            )
        )

    loosest_view = views[POSSIBLE_NAMES]
    template_hashes = np.zeros(len(token_counts), np.uint64)
    item_idx, positions = ragged_indices(np.diff(loosest_view.bounds))
    np.add.at(
        template_hashes,
        item_idx,
        mix64(chain(loosest_view.hashes, positions.view(np.uint64))),
    )
    return struct_array(
        template=template_hashes.view(np.int64),
        text_tokens=token_counts,
        widths=list_array(
            np.arange(len(token_counts) + 1) * len(views),
            np.column_stack(widths).ravel(),
        ),
        windows=_group_by_text(items, batches),
    )


def document_windows(
    docs: Templates,
    widths: Sequence[int],
    min_width: int,
    selector: Callable[[np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Return each document's windows of the items' `widths`. `selector` maps hashes to the indices to keep."""
    batches = [_extract_short_lines(docs, docs.tokens.bounds, min_width, selector)]
    if 0 in widths:
        line_breaks = np.flatnonzero(docs.tokens.characters.codes == ord("\n"))
        batches.append(
            _extract_short_lines(
                docs,
                np.append(0, docs.tokens.starts.searchsorted(line_breaks)),
                min_width,
                selector,
            )
        )
    for view_id, view in enumerate(docs.readings()):
        batches += [
            _extract_windows(docs, view_id, view, width, selector)
            for width in widths
            if width
        ]
    return _group_by_text(docs, batches)


def _extract_windows(
    texts: Templates,
    view_id: int,
    view: TemplateView,
    width: int,
    selector: Callable[[np.ndarray], np.ndarray],
) -> _WindowBatch:
    """Extract the selected windows of the given width from one view.

    Template windows are dropped if they have no slots (the verbatim view covers them) or are mostly slots
    (too generic). For each slot, `slots` holds the offset from the window start to the first occurrence
    of its value, an encoding that is independent of the actual values.
    """
    hashes = window_hashes(view.hashes + np.uint64(view_id), width)
    starts = selector(hashes)
    starts = starts[starts + width <= view.bounds[view.text_of[starts] + 1]]
    first_slot = view.slots.searchsorted(starts)
    slot_counts = view.slots.searchsorted(starts + width) - first_slot
    is_informative = (view_id == VERBATIM) | (slot_counts > 0) & (
        3 * slot_counts <= 2 * width
    )
    starts = starts[is_informative]
    first_slot = first_slot[is_informative]
    slot_counts = slot_counts[is_informative]

    window_idx, slot_offsets = ragged_indices(slot_counts)
    slot_idx = first_slot[window_idx] + slot_offsets
    slot_positions = view.slots[slot_idx]
    value_keys = chain(
        view.values[slot_idx], view.text_of[slot_positions].view(np.uint64)
    )
    _, first_occurrence, inverse = np.unique(
        value_keys, return_index=True, return_inverse=True
    )
    text_starts = texts.tokens.bounds[view.text_of[starts]]
    windows = struct_array(
        hash=hashes[starts].view(np.int64),
        reading=np.full(len(starts), view_id),
        position=starts - view.bounds[view.text_of[starts]],
        first=view.starts[starts] - text_starts,
        last=view.starts[starts + width] - 1 - text_starts,
        slots=list_array(
            offsets(slot_counts),
            slot_positions[first_occurrence][inverse] - starts[window_idx],
        ),
    )
    return _WindowBatch(windows, view.starts[starts])


def _extract_short_lines(
    texts: Templates,
    bounds: np.ndarray,
    min_width: int,
    selector: Callable[[np.ndarray], np.ndarray],
) -> _WindowBatch:
    """Extract the token spans between `bounds` that are shorter than `min_width`, hashing each as one window."""
    sizes = np.diff(bounds)
    short_lines = np.flatnonzero((sizes > 0) & (sizes < min_width))
    line_idx, positions = ragged_indices(sizes[short_lines])
    hashes = np.zeros(len(short_lines), np.uint64)
    np.add.at(
        hashes,
        line_idx,
        mix64(
            chain(
                texts.tokens.hashes[bounds[short_lines][line_idx] + positions],
                positions.view(np.uint64),
            )
        ),
    )
    selected = selector(hashes)
    zeros = np.zeros(len(selected), np.int64)
    windows = struct_array(
        hash=hashes[selected].view(np.int64),
        reading=zeros + VERBATIM,
        position=zeros,
        first=zeros,
        last=sizes[short_lines[selected]] - 1,
        slots=list_array(offsets(zeros), zeros[:0]),
    )
    return _WindowBatch(windows, bounds[short_lines[selected]])


def _group_by_text(texts: Templates, batches: Iterable[_WindowBatch]) -> pa.ListArray:
    windows, starts = zip(*batches)
    order = (starts := np.concatenate(starts)).argsort(kind="stable")
    return list_array(
        starts[order].searchsorted(texts.tokens.bounds),
        pa.concat_arrays(windows).take(order),
    )
