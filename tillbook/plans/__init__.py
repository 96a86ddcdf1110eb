"""End-to-end jobs: each takes a session and the folder of delivered tables.

Every job reads the tables lazily and returns a DataFrame; jobs that must
persist a result (the ledger, a notes snapshot, an export) also write it to a
fresh folder under the cluster's shared checkpoint folder.  Beside each job
sits, where it can be stated, the same result as DuckDB SQL over views named
after the tables; the test suite compares the two.
"""
