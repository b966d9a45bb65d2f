"""ledgerlake: a payments lakehouse pipeline on stock Apache Spark.

Raw landing files become bronze tables with lineage and a quarantine, bronze
feeds become type-2 silver histories, silver feeds the gold marts, and quality
checks, profiling, fraud-model training and table upkeep run over the same
tables.  Every operator is a function from DataFrames to DataFrames, so plans
stay declarative and Catalyst decides the physical strategy.

Subpackages:

* ``functions``  - column expressions (hashing, parsing, money, e-mail, rules)
* ``sources``    - reading and publishing tables, landing files, schema inference
* ``operators``  - cleansing, history (SCD2), marts, ranking, quality, ML, upkeep
* ``plans``      - the flows that chain operators into scheduled jobs
* ``streaming``  - Structured Streaming jobs over bronze and landing data
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
