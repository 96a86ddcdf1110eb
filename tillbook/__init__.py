"""tillbook: Spark jobs over the daily takings of retail stores.

The library turns folders of delivered spreadsheet exports into one
de-duplicated ledger, audits the days on which a store reported nothing,
compares stores and periods, and renders report tables with Italian number
and date formats.  Every operator is a function from DataFrames to
DataFrames, so it scales with the cluster rather than with one machine.
"""

__version__ = "0.1.0"
