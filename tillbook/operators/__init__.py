"""DataFrame operators: ingest, ledger views, audit, comparisons, analytics and reports."""
