"""Load, audit, trace and monitor coin ledgers on Apache Spark."""

from cointrail.ledger import Ledger
from cointrail.ledger_index import build_index, open_ledger
from cointrail.session import build_session
from cointrail.sources.versioned import read_versioned

__all__ = ["Ledger", "build_index", "build_session", "open_ledger", "read_versioned"]
