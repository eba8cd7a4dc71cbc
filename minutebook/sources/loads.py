"""Load identifiers that make writes idempotent when retried after a failure."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class Load:
    """Identifies a write, such as a micro-batch, by its ``writer`` and a monotonically increasing ``number``.

    If ``follows`` is set, the load is rejected unless that is still the writer's last committed number.
    """

    writer: str
    number: int = 0
    follows: int | None = None

    @staticmethod
    def fresh() -> Load:
        """Create a load with a unique writer ID, so it is never treated as a retry."""
        return Load(uuid.uuid4().hex)

    @property
    def name(self) -> str:
        """A folder name that uniquely identifies this load."""
        return f"{hashlib.sha256(self.writer.encode()).hexdigest()[:16]}-{self.number}"
