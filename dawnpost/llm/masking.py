"""PII masking: replace detected spans with placeholders that name their kind."""

import re
from collections.abc import Sequence

from dawnpost.llm.pii_patterns import KINDS, Span, spans_of_kind

# Context to rescan around a mask for each PII kind: one pattern matches backward from its start,
# the other forward from its end. Emails never fail validation, so masking cannot expose new ones.
_CONTEXT_PATTERNS = {
    "ip": (re.compile(rb"[0-9.]*"),) * 2,
    "card": (re.compile(rb"[0-9 -]*"),) * 2,
    "phone": (re.compile(rb"(?:(?:[ ().-]*+[0-9]){1,15}+\+)?"), re.compile(b"")),
}


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the earliest's kind.

    Masking can expose a match that adjacent text had invalidated, such as a card number running
    into an IP address. These are masked iteratively until none remain. Only the characters next to
    a new mask are rescanned, so the running time stays linear in the text length.
    """
    buffer, masks = _MaskingBuffer(text), []
    while spans:
        masks += (new_masks := _resolve_overlaps(spans))
        spans = buffer.bared_by(new_masks)
    parts, cursor = [], 0
    for kind, start, end in sorted(masks, key=lambda span: span.start):
        parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = end
    return "".join(parts) + text[cursor:]


def _resolve_overlaps(spans: Sequence[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


class _MaskingBuffer:
    """Forward and reversed copies of a text, one byte per code point, with masked spans zeroed."""

    def __init__(self, text: str):
        self._text = text
        self._onwards = bytearray(text.encode("ascii", "replace"))
        self._backwards = self._onwards[::-1]

    def bared_by(self, masks: Sequence[Span]) -> list[Span]:
        size, exposed_spans = len(self._text), set()
        for _, start, end in masks:
            self._onwards[start:end] = bytes(end - start)
            self._backwards[size - end : size - start] = bytes(end - start)
        for _, start, end in masks:
            for kind, (left_pattern, right_pattern) in _CONTEXT_PATTERNS.items():
                scan_start = (
                    size - left_pattern.match(self._backwards, size - start).end()
                )
                scan_end = right_pattern.match(self._onwards, end).end()
                exposed_spans.update(
                    spans_of_kind(kind, self._text[scan_start:start], offset=scan_start)
                )
                exposed_spans.update(
                    spans_of_kind(kind, self._text[end:scan_end], offset=end)
                )
        return sorted(exposed_spans, key=lambda span: KINDS.index(span.kind))
