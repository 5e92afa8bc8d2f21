"""tarmac: an airport operations warehouse built on Spark DataFrames.

Raw feeds (flights, bookings, bags, gate events, retail sales) are loaded as
text into bronze tables, cleaned into typed silver tables, checked against
data-quality rules, and published as a gold star schema with reports on top.

Subpackages
-----------
sources    reading raw feeds and writing bronze tables
functions  column expressions: parsing, text folding, time arithmetic
operators  reusable table operators (numbering, ranking, profiling, rules)
plans      the warehouse jobs: silver, gold, checks, reports, refresh
streaming  continuous ingest and windowed aggregates over arriving feeds
"""

DEFAULT_AS_OF = "2025-06-30 00:00:00"
DEFAULT_SEED = 42
