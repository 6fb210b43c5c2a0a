"""cumulus: warehouse modelling and product-analytics patterns as Spark jobs.

The package turns the recurring data-modelling patterns of an analytics
warehouse -- cumulative snapshots, type-2 history, activity bitmaps, reduced
fact arrays, growth accounting, funnels, rollups, property graphs, windowed
event streams and data checks -- into parameterised DataFrame transforms that
Catalyst can optimise and that scale with the cluster.

Layout:
    functions/  column expressions (classification, bitmaps, parsing, JSON)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table readers and writers (snapshots, versions, layouts)
    streaming/  Structured Streaming jobs over the hit stream
    plans/      named jobs that read the warehouse tables and compose the above
"""

__version__ = "0.1.0"
