"""Small-area population analytics on Spark.

Moves population data between geographies that do not nest: postal-code
crosswalks between census areas and postal zones, area-level deprivation
indices summarized per zone by three methods, census extracts reshaped into
age-sex tables, and regional population projections split down to areas.

Every operator is a function from DataFrames to a lazy DataFrame, so Catalyst
plans the whole job; the ``plans`` package wires them to tables on disk and
writes results, and ``streaming`` keeps crosswalk tables current as postal
links arrive.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
