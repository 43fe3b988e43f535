"""Reading landed tables and raw feed payloads; exporting results."""

from quotelake.sources.tables import read_landed, run_order

__all__ = ["read_landed", "run_order"]
