"""scrubdeck: profile, clean and repair messy listing tables with Spark.

The library is a set of plain functions over Spark DataFrames and Columns:

* ``sources``   - declared-schema table readers, dictionary readers, CSV line parsing
* ``functions`` - Column -> Column normalisers and the ordered rewrite-rule chain
* ``operators`` - DataFrame -> DataFrame building blocks (lookups, profiles,
                  distributions, repairs, ranks, feature screens)
* ``plans``     - end-to-end jobs over a folder of tables, one per report
* ``streaming`` - the same jobs over arriving files with checkpointed state
"""

__version__ = "0.1.0"
