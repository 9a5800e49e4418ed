"""tripyard: a Spark-native warehouse for monthly taxi-trip files.

The package finds monthly trip files on listing pages, keeps a ledger of
them, loads them into a raw table with stable ids, cleans and enriches the
trips, builds a star schema and a set of temporal and geographic marts, and
checks every layer with declarative data-quality rules.  Every step is a
DataFrame transformation planned by Catalyst; I/O sits at the edges.
"""

__version__ = "0.1.0"
