"""arcflow: directed-graph analytics on Spark DataFrames.

The library answers questions about large follower graphs held as edge tables
(``src`` follows ``dst``): degrees and adjacency, two-hop paths, directed
triangles, id-capped subgraphs used to size expensive runs, data-quality checks
on raw edge text, small-memory sketches and incremental (streaming) upkeep of
the same figures.  Every operator is a ``DataFrame -> DataFrame`` function that
composes with ``DataFrame.transform``; only the writers trigger actions.
"""

__version__ = "0.1.0"
