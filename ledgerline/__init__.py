"""ledgerline: change-data-capture logs of a retail bank turned into ledgers and reports.

Every public function takes DataFrames (or a session plus paths) and returns a DataFrame
built with Spark's own operators, so the same code runs on a laptop or on a cluster.

Layout:
    schemas      declared schemas of the three change logs and the product specs
    sources/     readers for the Parquet logs and the raw JSON landing folder, and the sinks
    functions/   column expressions (time formatting, deltas, normalisation)
    operators/   reusable DataFrame operators (filters, link resolution, skew-safe scans,
                 state compaction, version history, connected components)
    plans/       the named jobs and reports built from the operators
    streaming/   Structured Streaming versions of the ledger and state jobs
"""

from ledgerline.schemas import CARD, SAVINGS, PRODUCTS, ProductSpec

__all__ = ["CARD", "SAVINGS", "PRODUCTS", "ProductSpec"]
