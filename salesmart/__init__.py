"""salesmart: a Spark sales warehouse built from a flat back-office export.

Layers: the export (src) is appended by date into the raw layer, cleaned into the
staging relation, and loaded into a transaction fact and six type 2 dimensions plus a
calendar. Reports, data-quality checks and streaming ingestion run on those tables.
"""
