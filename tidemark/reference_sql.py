"""Reference SQL kept beside the jobs it states, for tests over the same tables."""

from __future__ import annotations

from importlib import resources

_FILES = {
    "duplicate_landed_pages": ("tidemark.plans", "duplicate_landed_pages.sql"),
    "topic_offset_gaps": ("tidemark.streaming", "topic_offset_gaps.sql"),
    "decode_topic_messages": ("tidemark.streaming", "decode_topic_messages.sql"),
    "topic_head": ("tidemark.streaming", "topic_head.sql"),
}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL over the landed tables registered as views under their names."""
    return {name: resources.files(pkg).joinpath(fname).read_text()
            for name, (pkg, fname) in _FILES.items()}
