"""Column expressions: hashes, ciphers, synthetic values and text helpers.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
SQL functions, so the work stays in the JVM and inside whole-stage codegen.
"""
