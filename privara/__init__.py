"""privara: de-identification of personal data in Spark tables.

Pseudonyms, per-subject column encryption, consistent synthetic values and
the table jobs around them (ingest, key management, rights requests,
profiling), all expressed as DataFrame operations so that Catalyst plans
them and executors do the work.
"""

__version__ = "0.1.0"
