"""Quality assurance of large file migrations, expressed as Spark DataFrame jobs.

The package reads manifests of files, their payload bytes, tracker catalogues, validator XML, sidecar
measurements and per-stage status queues, and computes checksums, content identity, conformance to encode
rules, fidelity gates and sticky stage verdicts.  Every operator is a function from DataFrames to a
DataFrame; the ``plans`` modules wire operators to tables stored as Parquet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
