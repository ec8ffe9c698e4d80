"""Email archive analytics on Apache Spark.

Data flows ``files -> mails -> messages -> counts -> reports``:

* :mod:`mailyard.sources` lists and reads mail directory trees, mbox archives and
  stored mail tables;
* :mod:`mailyard.functions` holds column expressions that turn raw RFC 822 bytes
  into typed header columns;
* :mod:`mailyard.operators` holds DataFrame -> DataFrame transforms, counts,
  reports, sketches, graph and model jobs;
* :mod:`mailyard.plans` wires the operators to the stored tables of an archive
  folder, one function per job, each taking ``(spark, base_dir)``;
* :mod:`mailyard.streaming` keeps the same statistics current over streams.
"""

__version__ = "0.1.0"
