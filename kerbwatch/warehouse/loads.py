"""Load identifiers, used as idempotency keys to distinguish retried writes from new ones."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class Load:
    """A write identified by ``source`` and sequence ``number``, such as a micro-batch or a digest directory.

    The source can be any string. Its loads must be written in ascending sequence order.
    """

    source: str
    number: int = 0

    @property
    def source_id(self) -> str:
        """A hash of the source that is safe to use in directory names and SQL."""
        return hashlib.sha256(self.source.encode()).hexdigest()[:16]

    @property
    def id(self) -> str:
        return f"{self.source_id}-{self.number}"


def split_load_id(load_id: str) -> tuple[str, int]:
    """Parse a ``Load.id`` into its source id and sequence number."""
    source_id, _, sequence_number = load_id.partition("-")
    return source_id, int(sequence_number)
