"""Span-based text replacement. A span is a struct of ``start`` and exclusive ``end`` code point offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.llm.columns import bind, record, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Text with no spans is returned unchanged.

    Spans need not be sorted. Overlapping spans are merged and use the first span's replacement.
    """

    def build_edit(span: Column) -> Column:
        return record(start=span["start"], end=span["end"], new=replacement(span))

    def apply_edits(edits: Column) -> Column:
        # UTF-32 gives constant-time access by code point; UTF-8 would need a scan from the start.
        utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
        splice_args = record(
            wide=utf32_text, reach=prefix_scan(edits["end"], F.greatest)
        )
        return bind(
            splice_args, lambda args: _splice(args["wide"], edits, args["reach"])
        )

    edited_text = bind(F.sort_array(F.transform(spans, build_edit)), apply_edits)
    return F.when(F.size(spans) > 0, edited_text).otherwise(text)


def _splice(utf32_text: Column, edits: Column, max_ends: Column) -> Column:
    """Concatenate the replacements and unedited text; ``max_ends`` is the running maximum of ``end``."""

    def slice_text(start: Column, end: Column) -> Column:
        segment = F.substring(
            utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

    def render_edit(edit: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
        return F.when(
            edit["start"] >= prev_end,
            F.concat(slice_text(prev_end, edit["start"]), edit["new"]),
        )

    suffix = slice_text(F.element_at(max_ends, -1), F.length(utf32_text) / 4)
    return F.concat_ws("", F.transform(edits, render_edit), suffix)
