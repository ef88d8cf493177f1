"""vultus: face-identification analytics on Spark.

The package turns labelled face-image collections, embedding stores, camera
scene frames and detector output into tables: decoded and filtered images,
exact cosine nearest-neighbour matches with open-set rejection, evaluation
metrics, per-scene identities and live rosters, in batch or as a stream.

Layout:

- ``sources``    read the input tables and decode image files
- ``functions``  column expressions and per-image NumPy kernels
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      whole jobs over the named tables of a folder
- ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
