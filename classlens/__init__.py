"""classlens: usage, adoption and survey analytics for a lesson-planning product, on Spark.

Sub-packages:

* ``functions``  - column expressions (text cleaning, number readers, dates, lookups)
* ``sources``    - table schemas, loaders, the versioned table store and sinks
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - report jobs of (spark, tables_dir)
* ``streaming``  - incremental usage tables fed by the session stream
* ``session``    - the shared work folder, checkpoints and size-checked broadcasts
* ``cli``        - ``python -m classlens``: list the report jobs, run one, show, save or explain it
"""

__version__ = "0.1.0"
